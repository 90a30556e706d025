WITH advisors AS (
  SELECT codigo_cliente, codigo_assessor FROM positions WHERE codigo_cliente IS NOT NULL AND data_posicao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigo_cliente ORDER BY data_posicao DESC, id DESC) = 1
), held AS (
  SELECT codigo_cliente, ticker, MAX(data_vencimento) AS due,
         SUM(CASE tipo_operacao WHEN 'APLICAÇÃO' THEN quantidade WHEN 'RESGATE' THEN -quantidade END) AS units,
         SUM(COALESCE(volume, 0)) AS invested
  FROM fixed_income_orders WHERE codigo_cliente IS NOT NULL AND ticker IS NOT NULL GROUP BY codigo_cliente, ticker
)
SELECT h.codigo_cliente, h.ticker, h.due, h.units, h.invested, a.codigo_assessor
FROM held h LEFT JOIN advisors a USING (codigo_cliente)
WHERE h.units > 0 AND h.due >= (SELECT MAX(data_ordem) FROM fixed_income_orders)
