WITH m AS (
  SELECT codigo_cliente AS c, CAST(date_trunc('month', data_posicao) AS DATE) AS ref, codigo_assessor AS a, segmento AS g, profissao AS p, sexo AS s
  FROM positions
  WHERE codigo_cliente IS NOT NULL AND data_posicao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigo_cliente, date_trunc('month', data_posicao) ORDER BY data_posicao DESC, id DESC) = 1
), numbered AS (
  SELECT *, year(ref) * 12 + month(ref) - row_number() OVER (PARTITION BY c, a, g, p, s ORDER BY ref) AS island FROM m
)
SELECT c, MIN(ref), MAX(ref), a, g, p, s, MAX(ref) = (SELECT MAX(ref) FROM m)
FROM numbered GROUP BY c, a, g, p, s, island
