WITH orders AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT codigo_cliente, data_ordem, codigo_assessor, volume AS rf, 0 AS rv, receita_a_dividir AS revenue FROM fixed_income_orders
    UNION ALL
    SELECT codigo_cliente, data_ordem, codigo_assessor, 0, volume, receita_corretagem FROM equity_orders)
), owners AS (
  SELECT o.n, arg_max(p.codigo_assessor, (p.data_posicao, p.id)) AS client_advisor
  FROM orders o JOIN positions p ON p.codigo_cliente = o.codigo_cliente AND CAST(p.data_posicao AS DATE) <= o.data_ordem
  WHERE p.codigo_assessor IS NOT NULL GROUP BY o.n
)
SELECT CAST(date_trunc('month', data_ordem) AS DATE), codigo_assessor, client_advisor, COUNT(*),
       ABS(SUM(COALESCE(rf, 0))), ABS(SUM(COALESCE(rv, 0))), SUM(COALESCE(revenue, 0))
FROM orders LEFT JOIN owners USING (n) GROUP BY ALL
