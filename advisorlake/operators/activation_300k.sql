-- activation_300k: first month in which a client's net inflow reaches 300,000,
-- by one large inflow or by the sum of all so far. What follows the first such
-- month cannot move it, so resets after a large inflow need no treatment here.
SELECT codigo_cliente, CAST(date_trunc('month', MIN(data_posicao)) AS DATE) AS data_ativacao_300k
FROM (
    SELECT codigo_cliente, data_posicao, captacao_liquida_em_m AS inflow,
           SUM(captacao_liquida_em_m) OVER (PARTITION BY codigo_cliente ORDER BY data_posicao, id
                                            ROWS UNBOUNDED PRECEDING) AS so_far
    FROM positions
    WHERE codigo_cliente IS NOT NULL AND data_posicao IS NOT NULL AND captacao_liquida_em_m IS NOT NULL
)
WHERE GREATEST(inflow, so_far) >= 300000
GROUP BY codigo_cliente
