-- quarantine_rejected_rows: sheet rows the loads of each report's newest file refuse.
WITH files AS (
    SELECT file_path, modified_at, regexp_extract(file_path, '[^/]*$') AS file_name,
           regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) AS report
    FROM landed_files
),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report ORDER BY modified_at DESC, file_path DESC) AS rn
        FROM files WHERE report <> '')
    WHERE rn = 1
),
h AS (
    SELECT rr.file_path, list_transform(rr.cells, lambda c: c."text") AS labels
    FROM report_rows rr JOIN newest USING (file_path) WHERE rr.row_num = 1
),
positions AS (
    SELECT r.file_path, r.row_num,
        CAST(date_trunc('month', try_strptime(split_part(n.file_name, '_', 2), '%Y%m%d')) AS DATE) AS m,
        CASE WHEN r.cells[list_position(h.labels, 'Data Posição')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data Posição')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data Posição')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data Posição')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS data_posicao
    FROM report_rows r JOIN newest n USING (file_path) LEFT JOIN h USING (file_path)
    WHERE n.report = 'positivador' AND r.row_num > 1
),
orders AS (
    SELECT r.file_path, r.row_num,
        r.cells[list_position(h.labels, 'Data')] IS NULL OR r.cells[list_position(h.labels, 'Data')]."text" IS NULL OR trim(r.cells[list_position(h.labels, 'Data')]."text") = ''
            OR regexp_matches(r.cells[list_position(h.labels, 'Data')]."text", '(?i)(total|nenhum filtro aplicado|filtros aplicados)') AS footer,
        CAST(CASE WHEN r.cells[list_position(h.labels, 'Data')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE) AS order_date
    FROM report_rows r JOIN newest n USING (file_path) LEFT JOIN h USING (file_path)
    WHERE n.report IN ('ordens_rf', 'ordens_rv') AND r.row_num > 1
),
ref AS (
    SELECT file_path, MAX(order_date) FILTER (WHERE NOT footer) AS reference_date
    FROM orders GROUP BY file_path
)
SELECT file_path, row_num,
    CASE WHEN data_posicao IS NULL THEN 'invalid_date' ELSE 'outside_month' END AS reason
FROM positions
WHERE m IS NOT NULL
  AND (data_posicao IS NULL OR CAST(date_trunc('month', data_posicao) AS DATE) <> m)
UNION ALL
SELECT o.file_path, o.row_num,
    CASE WHEN footer THEN 'footer' WHEN order_date IS NULL THEN 'invalid_date'
         ELSE 'outside_month' END
FROM orders o JOIN ref USING (file_path)
WHERE ref.reference_date IS NOT NULL
  AND (footer OR order_date IS NULL
       OR date_trunc('month', order_date) <> date_trunc('month', ref.reference_date))
