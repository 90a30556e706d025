-- load_positions: positions after loading the newest positivador report into its month.
-- Uses the views latest_file, route_reports and clean_positions_report.
WITH target AS (
    SELECT l.file_path, CAST(date_trunc('month', r.data_date) AS DATE) AS m
    FROM latest_file l JOIN route_reports r USING (file_path)
    WHERE l.report = 'positivador' AND r.data_date IS NOT NULL
      AND l.file_path IN (SELECT file_path FROM report_rows)
)
SELECT s.* FROM positions s
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE CAST(date_trunc('month', s.data_posicao) AS DATE) = t.m)
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM positions) + c.row_num - 1 AS id,
       c.* EXCLUDE (file_path, row_num)
FROM clean_positions_report c JOIN target t USING (file_path)
WHERE CAST(date_trunc('month', c.data_posicao) AS DATE) = t.m
