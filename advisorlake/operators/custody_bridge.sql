WITH m AS (
  SELECT codigo_cliente AS c, CAST(date_trunc('month', data_posicao) AS DATE) AS ref, codigo_assessor AS a,
         COALESCE(net_em_m, 0) AS net, COALESCE(captacao_liquida_em_m, 0) AS inflow
  FROM positions
  WHERE codigo_cliente IS NOT NULL AND data_posicao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigo_cliente, date_trunc('month', data_posicao) ORDER BY data_posicao DESC, id DESC) = 1
), pairs AS (
  SELECT COALESCE(n.ref, CAST(o.ref + INTERVAL 1 MONTH AS DATE)) AS ref, n.c IS NOT NULL AS here, o.c IS NOT NULL AS was,
         n.a AS a, o.a AS old_a, COALESCE(n.net, 0) AS net, COALESCE(n.inflow, 0) AS inflow, COALESCE(o.net, 0) AS old_net
  FROM m n FULL JOIN m o ON n.c = o.c AND n.ref = CAST(o.ref + INTERVAL 1 MONTH AS DATE)
), sides AS (
  SELECT ref, a, 0 AS opening, CASE WHEN was AND a IS DISTINCT FROM old_a THEN old_net ELSE 0 END AS t_in,
         0 AS t_out, 0 AS departed, inflow, net AS closing FROM pairs WHERE here
  UNION ALL
  SELECT ref, old_a, old_net, 0, CASE WHEN here AND a IS DISTINCT FROM old_a THEN old_net ELSE 0 END,
         CASE WHEN here THEN 0 ELSE old_net END, 0, 0 FROM pairs WHERE was
)
SELECT ref, a, SUM(opening), SUM(t_in), SUM(t_out), SUM(departed), SUM(inflow),
       SUM(closing) - SUM(opening) - SUM(t_in) + SUM(t_out) + SUM(departed) - SUM(inflow), SUM(closing)
FROM sides WHERE ref IN (SELECT ref FROM m) GROUP BY ref, a
