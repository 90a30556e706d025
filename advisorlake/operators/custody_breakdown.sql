-- custody_breakdown: chart rows of the top 50 advisor-months by net_total.
-- Uses the views advisor_monthly and label_encoding.
WITH top AS (
    SELECT CAST(a.code AS VARCHAR) AS codigo_assessor, f.*  EXCLUDE (codigo_assessor)
    FROM (SELECT * FROM advisor_monthly
          ORDER BY net_total DESC, data_referencia ASC NULLS LAST, codigo_assessor ASC NULLS LAST
          LIMIT 50) f
    JOIN label_encoding a ON a.column_name = 'codigo_assessor'
        AND a.value IS NOT DISTINCT FROM f.codigo_assessor
),
long AS (
    SELECT codigo_assessor, 'RF' AS Categoria, net_renda_fixa AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'FII' AS Categoria, net_fundos_imobiliarios AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'RV' AS Categoria, net_renda_variavel AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'FUNDOS' AS Categoria, net_fundos AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'FINANCEIRO' AS Categoria, net_financeiro AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'PREVIDÊNCIA' AS Categoria, net_previdencia AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'OUTROS' AS Categoria, net_outros AS Valor FROM top
)
SELECT codigo_assessor, Categoria, Valor,
       CASE WHEN Valor > 0 THEN log10(CAST(Valor AS DOUBLE) + 1) ELSE 0.0 END AS Valor_Log,
       CASE WHEN Valor IS NULL THEN NULL WHEN Valor = 0 THEN '0' ELSE (CASE WHEN Valor < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(Valor AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(Valor AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS Valor_Masked
FROM long
