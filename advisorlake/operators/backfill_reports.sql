-- backfill_reports: per report and target month, the newest readable file and the rows its
-- load writes. Uses the views discover_reports, route_reports, order_file_dates and the four
-- clean_*_report queries.
WITH facts AS (
    SELECT d.file_path, d.report, d.modified_at,
           CASE WHEN d.report IN ('positivador', 'saldo')
                THEN CAST(date_trunc('month', r.data_date) AS DATE)
                ELSE o.reference_month END AS target_month
    FROM discover_reports d
    JOIN route_reports r USING (file_path)
    LEFT JOIN order_file_dates o USING (file_path)
    WHERE d.file_path IN (SELECT file_path FROM report_rows)
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report, target_month
                                     ORDER BY modified_at DESC, file_path DESC) AS rn
        FROM facts WHERE target_month IS NOT NULL)
    WHERE rn = 1
),
inserted AS (
    SELECT c.file_path, COUNT(*) AS n
    FROM clean_positions_report c JOIN facts f USING (file_path)
    WHERE CAST(date_trunc('month', c.data_posicao) AS DATE) = f.target_month
    GROUP BY c.file_path
    UNION ALL SELECT file_path, COUNT(*) FROM clean_balances_report GROUP BY file_path
    UNION ALL SELECT file_path, COUNT(*) FROM clean_fixed_income_report GROUP BY file_path
    UNION ALL SELECT file_path, COUNT(*) FROM clean_equity_report GROUP BY file_path
)
SELECT c.report, c.target_month, c.file_path, COALESCE(i.n, 0) AS rows_written
FROM chosen c LEFT JOIN inserted i USING (file_path)
