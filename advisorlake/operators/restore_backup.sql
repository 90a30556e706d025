SELECT 'positions', CAST(date_trunc('month', data_posicao) AS DATE), COUNT(*), SUM(COALESCE(net_em_m, 0)) FROM positions GROUP BY 2
UNION ALL
SELECT 'balances', CAST(date_trunc('month', data_saldo) AS DATE), COUNT(*), SUM(COALESCE(saldo_total, 0)) FROM balances GROUP BY 2
UNION ALL
SELECT 'fixed_income_orders', CAST(date_trunc('month', data_ordem) AS DATE), COUNT(*), SUM(COALESCE(volume, 0)) FROM fixed_income_orders GROUP BY 2
UNION ALL
SELECT 'equity_orders', CAST(date_trunc('month', data_ordem) AS DATE), COUNT(*), SUM(COALESCE(volume, 0)) FROM equity_orders GROUP BY 2
UNION ALL
SELECT 'asset_types', NULL, COUNT(*), NULL FROM asset_types HAVING COUNT(*) > 0
UNION ALL
SELECT 'professions', NULL, COUNT(*), NULL FROM professions HAVING COUNT(*) > 0
UNION ALL
SELECT 'file_ledger', NULL, COUNT(*), NULL FROM file_ledger HAVING COUNT(*) > 0
