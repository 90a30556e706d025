WITH b AS (
  SELECT * FROM balances WHERE codigo_cliente IS NOT NULL AND data_saldo IS NOT NULL
), latest AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY codigo_cliente ORDER BY data_saldo DESC, id DESC) = 1
), names AS (
  SELECT codigo_cliente, nome_cliente FROM b WHERE nome_cliente IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigo_cliente ORDER BY data_saldo DESC, id DESC) = 1
), orders AS (
  SELECT codigo_cliente, MAX(data_ordem) AS last_order
  FROM (SELECT codigo_cliente, data_ordem FROM fixed_income_orders UNION ALL SELECT codigo_cliente, data_ordem FROM equity_orders)
  GROUP BY codigo_cliente
), since AS (
  SELECT x.codigo_cliente, MIN(x.data_saldo) AS cash_since FROM b x
  WHERE NOT EXISTS (SELECT 1 FROM b y WHERE y.codigo_cliente = x.codigo_cliente AND y.data_saldo >= x.data_saldo
                    AND (y.saldo_total IS NULL OR y.saldo_total <= 0))
  GROUP BY x.codigo_cliente
)
SELECT l.codigo_cliente, n.nome_cliente, l.codigo_assessor, l.data_saldo, l.saldo_total, s.cash_since, o.last_order
FROM latest l LEFT JOIN names n USING (codigo_cliente) LEFT JOIN orders o USING (codigo_cliente) LEFT JOIN since s USING (codigo_cliente)
WHERE l.saldo_total > 0 AND date_trunc('month', l.data_saldo) = (SELECT MAX(date_trunc('month', data_saldo)) FROM b)
