-- breakdown_advisor_order: advisors of each breakdown by stacked log total, ascending.
-- Uses the five breakdown queries as views.
WITH b AS (
    SELECT 'revenue' AS breakdown, codigo_assessor, Valor_Log FROM revenue_breakdown
    UNION ALL SELECT 'custody', codigo_assessor, Valor_Log FROM custody_breakdown
    UNION ALL SELECT 'inflow', codigo_assessor, Valor_Log FROM inflow_breakdown
    UNION ALL SELECT 'client_mix', codigo_assessor, Valor_Log FROM client_mix_breakdown
    UNION ALL SELECT 'volume', codigo_assessor, Valor_Log FROM volume_breakdown
),
t AS (SELECT breakdown, codigo_assessor, SUM(Valor_Log) AS total_log FROM b GROUP BY ALL)
SELECT breakdown, codigo_assessor, total_log,
       CAST(row_number() OVER (PARTITION BY breakdown ORDER BY total_log, codigo_assessor) AS INTEGER)
           AS position
FROM t
