-- load_equity_orders: equity_orders after loading the newest ordens_rv report into its month.
-- Uses the views latest_file, route_reports, order_file_dates and clean_equity_report.
WITH target AS (
    SELECT l.file_path, o.reference_month AS m
    FROM latest_file l JOIN order_file_dates o USING (file_path)
    WHERE l.report = 'ordens_rv' AND o.reference_month IS NOT NULL
)
SELECT s.* FROM equity_orders s
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE CAST(date_trunc('month', s.data_ordem) AS DATE) = t.m)
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM equity_orders) + c.row_num - 1 AS id,
       c.* EXCLUDE (file_path, row_num)
FROM clean_equity_report c JOIN target t USING (file_path)
