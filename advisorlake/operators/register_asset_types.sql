-- register_asset_types: the list plus unseen product types; first arrival sets the category.
WITH arrivals AS (
    SELECT tipo_ativo AS value, 0 AS src, id FROM fixed_income_orders WHERE tipo_ativo IS NOT NULL
    UNION ALL
    SELECT tipo_produto, 1, id FROM equity_orders WHERE tipo_produto IS NOT NULL
),
firsts AS (
    SELECT value, src, id
    FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY src, id) AS rn FROM arrivals)
    WHERE rn = 1 AND value NOT IN (SELECT tipo_ativo FROM asset_types)
)
SELECT id, tipo_ativo, categoria FROM asset_types
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM asset_types) + row_number() OVER (ORDER BY src, id),
       value, CASE WHEN src = 0 THEN 'Renda Fixa' ELSE 'Renda Variável' END
FROM firsts
