-- load_balances: balances after loading the newest saldo report into its month.
-- Uses the views latest_file, route_reports, order_file_dates and clean_balances_report.
WITH target AS (
    SELECT l.file_path, CAST(date_trunc('month', r.data_date) AS DATE) AS m
    FROM latest_file l JOIN route_reports r USING (file_path)
    WHERE l.report = 'saldo' AND r.data_date IS NOT NULL
      AND l.file_path IN (SELECT file_path FROM report_rows)
)
SELECT s.* FROM balances s
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE CAST(date_trunc('month', s.data_saldo) AS DATE) = t.m)
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM balances) + c.row_num - 1 AS id,
       c.* EXCLUDE (file_path, row_num)
FROM clean_balances_report c JOIN target t USING (file_path)
