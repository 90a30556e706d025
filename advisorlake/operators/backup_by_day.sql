-- backup_by_day: rows per fact table and calendar day of its date column, undated rows left out.
SELECT 'positions' AS table_name, CAST(data_posicao AS DATE) AS day, COUNT(*) AS rows
FROM positions WHERE data_posicao IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'balances', data_saldo, COUNT(*) FROM balances WHERE data_saldo IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'fixed_income_orders', data_ordem, COUNT(*) FROM fixed_income_orders
WHERE data_ordem IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'equity_orders', data_ordem, COUNT(*) FROM equity_orders
WHERE data_ordem IS NOT NULL GROUP BY ALL
