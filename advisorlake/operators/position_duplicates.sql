-- position_duplicates: client-months held by more than one positions row.
WITH r AS (
    SELECT * EXCLUDE (id), CAST(date_trunc('month', data_posicao) AS DATE) AS data_referencia
    FROM positions
    WHERE codigo_cliente IS NOT NULL
),
variants AS (
    SELECT codigo_cliente, data_referencia, COUNT(*) AS variants
    FROM (SELECT DISTINCT * FROM r)
    GROUP BY ALL
),
dates AS (
    SELECT codigo_cliente, data_referencia, COUNT(*) AS dates
    FROM (SELECT DISTINCT codigo_cliente, data_referencia, data_posicao FROM r)
    GROUP BY ALL
)
SELECT c.codigo_cliente, c.data_referencia, c.row_count, v.variants, d.dates
FROM (SELECT codigo_cliente, data_referencia, COUNT(*) AS row_count FROM r GROUP BY ALL) c
JOIN variants v ON c.codigo_cliente = v.codigo_cliente
    AND c.data_referencia IS NOT DISTINCT FROM v.data_referencia
JOIN dates d ON c.codigo_cliente = d.codigo_cliente
    AND c.data_referencia IS NOT DISTINCT FROM d.data_referencia
WHERE c.row_count > 1
