-- ingest_new_reports: the action an ingestion run takes for each discovered report file and
-- the rows it inserts. Uses the views discover_reports, route_reports, order_file_dates,
-- latest_file, changed_files, skip_loaded_dates and the four clean_*_report queries.
WITH facts AS (
    SELECT d.file_path, d.report,
           CASE WHEN d.report IN ('positivador', 'saldo')
                THEN CAST(date_trunc('month', r.data_date) AS DATE)
                ELSE o.reference_month END AS m,
           d.file_path IN (SELECT file_path FROM report_rows) AS has_rows
    FROM discover_reports d
    JOIN route_reports r USING (file_path)
    LEFT JOIN order_file_dates o USING (file_path)
),
inserted AS (
    SELECT c.file_path, COUNT(*) AS n
    FROM clean_positions_report c JOIN facts f USING (file_path)
    WHERE CAST(date_trunc('month', c.data_posicao) AS DATE) = f.m
    GROUP BY c.file_path
    UNION ALL SELECT file_path, COUNT(*) FROM clean_balances_report GROUP BY file_path
    UNION ALL SELECT file_path, COUNT(*) FROM clean_fixed_income_report GROUP BY file_path
    UNION ALL SELECT file_path, COUNT(*) FROM clean_equity_report GROUP BY file_path
),
actions AS (
    SELECT f.file_path, f.report,
           CASE WHEN l.file_path IS NULL THEN 'not_newest'
                WHEN NOT c.should_load THEN 'unchanged'
                WHEN COALESCE(s.already_loaded, false) THEN 'loaded_date'
                WHEN NOT f.has_rows OR f.m IS NULL THEN 'failed'
                ELSE 'loaded' END AS action
    FROM facts f
    LEFT JOIN latest_file l USING (file_path)
    JOIN changed_files c USING (file_path)
    LEFT JOIN skip_loaded_dates s USING (file_path)
)
SELECT a.file_path, a.report, a.action,
       CASE WHEN a.action = 'loaded' THEN COALESCE(i.n, 0) ELSE 0 END AS rows_inserted
FROM actions a LEFT JOIN inserted i USING (file_path)
