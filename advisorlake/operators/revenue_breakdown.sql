-- revenue_breakdown: chart rows of the top 50 advisor-months by receita_bruta_total.
-- Uses the views advisor_monthly and label_encoding.
WITH top AS (
    SELECT CAST(a.code AS VARCHAR) AS codigo_assessor, f.*  EXCLUDE (codigo_assessor)
    FROM (SELECT * FROM advisor_monthly
          ORDER BY receita_bruta_total DESC, data_referencia ASC NULLS LAST, codigo_assessor ASC NULLS LAST
          LIMIT 50) f
    JOIN label_encoding a ON a.column_name = 'codigo_assessor'
        AND a.value IS NOT DISTINCT FROM f.codigo_assessor
),
long AS (
    SELECT codigo_assessor, 'BOVESPA' AS Categoria, receita_bovespa_total AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'FUTUROS' AS Categoria, receita_futuros_total AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'RF BANCÁRIOS' AS Categoria, receita_rf_bancarios_total AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'RF PRIVADOS' AS Categoria, receita_rf_privados_total AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'RF PÚBLICOS' AS Categoria, receita_rf_publicos_total AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'ALUGUEL' AS Categoria, receita_aluguel_total AS Valor FROM top
    UNION ALL
    SELECT codigo_assessor, 'COMPLEMENTO' AS Categoria, receita_complemento_total AS Valor FROM top
)
SELECT codigo_assessor, Categoria, Valor,
       CASE WHEN Valor > 0 THEN log10(CAST(Valor AS DOUBLE) + 1) ELSE 0.0 END AS Valor_Log,
       CASE WHEN Valor IS NULL THEN NULL WHEN Valor = 0 THEN '0' ELSE (CASE WHEN Valor < 0 THEN '-' ELSE '' END) || left(split_part(CAST(round(abs(CAST(Valor AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1), 2) || repeat('*', greatest(length(split_part(CAST(round(abs(CAST(Valor AS DECIMAL(38,6))), 2) AS VARCHAR), '.', 1)) - 2, 0)) || '.**' END AS Valor_Masked
FROM long
