-- order_file_dates: latest valid order date, its month and row counts per order file.
WITH files AS (
    SELECT file_path,
           regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) AS report
    FROM landed_files
),
order_files AS (
    SELECT file_path, report FROM files
    WHERE report IN ('ordens_rf', 'ordens_rv')
      AND file_path IN (SELECT file_path FROM report_rows)
),
h AS (
    SELECT rr.file_path, list_transform(rr.cells, lambda c: c."text") AS labels
    FROM report_rows rr JOIN order_files USING (file_path) WHERE rr.row_num = 1
),
flags AS (
    SELECT r.file_path, r.row_num,
        r.cells[list_position(h.labels, 'Data')] IS NULL OR r.cells[list_position(h.labels, 'Data')]."text" IS NULL OR trim(r.cells[list_position(h.labels, 'Data')]."text") = ''
            OR regexp_matches(r.cells[list_position(h.labels, 'Data')]."text", '(?i)(total|nenhum filtro aplicado|filtros aplicados)') AS footer,
        CAST(CASE WHEN r.cells[list_position(h.labels, 'Data')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE) AS order_date
    FROM report_rows r JOIN order_files USING (file_path) LEFT JOIN h USING (file_path)
    WHERE r.row_num > 1
)
SELECT f.file_path, f.report,
    MAX(x.order_date) FILTER (WHERE NOT x.footer) AS reference_date,
    CAST(date_trunc('month', MAX(x.order_date) FILTER (WHERE NOT x.footer)) AS DATE) AS reference_month,
    COUNT(x.row_num) FILTER (WHERE NOT x.footer AND x.order_date IS NOT NULL) AS valid_rows,
    COUNT(x.row_num) FILTER (WHERE x.footer OR x.order_date IS NULL) AS dropped_rows
FROM order_files f LEFT JOIN flags x USING (file_path)
GROUP BY f.file_path, f.report
