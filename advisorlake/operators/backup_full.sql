-- backup_full: row count of the full export of each non-empty database table.
SELECT * FROM (
    SELECT 'positions' AS table_name, COUNT(*) AS rows FROM positions
    UNION ALL SELECT 'balances', COUNT(*) FROM balances
    UNION ALL SELECT 'fixed_income_orders', COUNT(*) FROM fixed_income_orders
    UNION ALL SELECT 'equity_orders', COUNT(*) FROM equity_orders
    UNION ALL SELECT 'asset_types', COUNT(*) FROM asset_types
    UNION ALL SELECT 'professions', COUNT(*) FROM professions
    UNION ALL SELECT 'file_ledger', COUNT(*) FROM file_ledger
) WHERE rows > 0
