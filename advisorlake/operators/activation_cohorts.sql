-- activation_cohorts: active, activated, churned and 300K-activated clients per month.
-- Uses the activation query registered as the view activation_300k.
WITH m AS (
    SELECT CAST(date_trunc('month', data_posicao) AS DATE) AS data_referencia,
        COUNT(DISTINCT codigo_cliente) AS clients_active,
        COUNT(DISTINCT CASE WHEN ativou_em_m = 'Sim' THEN codigo_cliente END) AS clients_activated,
        COUNT(DISTINCT CASE WHEN evadiu_em_m = 'Sim' THEN codigo_cliente END) AS clients_churned
    FROM positions
    WHERE data_posicao IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, COALESCE(a.n, 0) AS clients_300k
FROM m
LEFT JOIN (SELECT data_ativacao_300k, COUNT(*) AS n FROM activation_300k GROUP BY ALL) a
    ON m.data_referencia = a.data_ativacao_300k
