-- client_mix_breakdown: chart rows of the top 50 advisor-months by clientes_pf + clientes_pj.
-- Uses the views advisor_monthly and label_encoding.
WITH top AS (
    SELECT CAST(a.code AS VARCHAR) AS codigo_assessor, f.*  EXCLUDE (codigo_assessor)
    FROM (SELECT * FROM advisor_monthly
    WHERE clientes_pf + clientes_pj > 0
          ORDER BY clientes_pf + clientes_pj DESC, data_referencia ASC NULLS LAST, codigo_assessor ASC NULLS LAST
          LIMIT 50) f
    JOIN label_encoding a ON a.column_name = 'codigo_assessor'
        AND a.value IS NOT DISTINCT FROM f.codigo_assessor
),
long AS (
    SELECT codigo_assessor, 'PESSOA FÍSICA' AS Categoria, clientes_pf AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'PESSOA JURÍDICA' AS Categoria, clientes_pj AS Valor FROM top
)
SELECT codigo_assessor, Categoria, Valor,
       CASE WHEN Valor > 0 THEN log10(CAST(Valor AS DOUBLE) + 1) ELSE 0.0 END AS Valor_Log,
       CASE WHEN Valor IS NULL THEN NULL WHEN Valor = 0 THEN '0' ELSE left(CAST(Valor AS VARCHAR), 1) || '*' END AS Valor_Masked
FROM long
WHERE Valor > 0
