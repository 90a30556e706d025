-- date_coverage: rows, distinct days and undated rows per fact table.
SELECT 'positions' AS table_name, COUNT(*) AS rows,
       COUNT(DISTINCT CAST(data_posicao AS DATE)) AS days,
       COUNT(*) FILTER (WHERE data_posicao IS NULL) AS invalid_dates
FROM positions
UNION ALL
SELECT 'balances', COUNT(*), COUNT(DISTINCT data_saldo), COUNT(*) FILTER (WHERE data_saldo IS NULL)
FROM balances
UNION ALL
SELECT 'fixed_income_orders', COUNT(*), COUNT(DISTINCT data_ordem),
       COUNT(*) FILTER (WHERE data_ordem IS NULL)
FROM fixed_income_orders
UNION ALL
SELECT 'equity_orders', COUNT(*), COUNT(DISTINCT data_ordem),
       COUNT(*) FILTER (WHERE data_ordem IS NULL)
FROM equity_orders
