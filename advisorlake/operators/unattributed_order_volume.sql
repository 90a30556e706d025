-- unattributed_order_volume: orders whose month and advisor have no positions row.
WITH o AS (
    SELECT 'rf' AS source, CAST(date_trunc('month', data_ordem) AS DATE) AS data_referencia,
           codigo_assessor, volume
    FROM fixed_income_orders
    UNION ALL
    SELECT 'rv', CAST(date_trunc('month', data_ordem) AS DATE), codigo_assessor, volume
    FROM equity_orders
)
SELECT source, data_referencia, codigo_assessor,
       COUNT(*) AS orders, SUM(COALESCE(volume, 0)) AS net_volume
FROM o
WHERE NOT EXISTS (
    SELECT 1 FROM positions p
    WHERE CAST(date_trunc('month', p.data_posicao) AS DATE) = o.data_referencia
      AND p.codigo_assessor = o.codigo_assessor
)
GROUP BY ALL
