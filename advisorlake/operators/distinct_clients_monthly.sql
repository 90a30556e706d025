-- distinct_clients_monthly: position rows and distinct clients per month and advisor.
SELECT
    CAST(date_trunc('month', data_posicao) AS DATE) AS data_referencia,
    codigo_assessor,
    COUNT(*) AS position_rows,
    COUNT(DISTINCT codigo_cliente) AS clients
FROM positions
GROUP BY ALL
