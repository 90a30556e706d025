-- clean_balances_report: typed cash snapshot rows dated by the file name.
WITH files AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name
    FROM landed_files
    WHERE regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) = 'saldo'
),
h AS (
    SELECT rr.file_path, list_transform(rr.cells, lambda c: c."text") AS labels
    FROM report_rows rr JOIN files USING (file_path) WHERE rr.row_num = 1
)
SELECT r.file_path, r.row_num,
    CASE WHEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Conta')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(r.cells[list_position(h.labels, 'Conta')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(r.cells[list_position(h.labels, 'Conta')]."text") AS DECIMAL(38,8)) AS BIGINT) END AS codigo_cliente,
    r.cells[list_position(h.labels, 'Cliente')]."text" AS nome_cliente,
    CASE WHEN r.cells[list_position(h.labels, 'Assessor')]."text" IS NULL OR trim(r.cells[list_position(h.labels, 'Assessor')]."text") = '' THEN NULL WHEN starts_with(r.cells[list_position(h.labels, 'Assessor')]."text", 'A') THEN r.cells[list_position(h.labels, 'Assessor')]."text" ELSE 'A' || r.cells[list_position(h.labels, 'Assessor')]."text" END AS codigo_assessor,
    CASE WHEN r.cells[list_position(h.labels, 'D0')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'D0')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'D0')]."text") AS DECIMAL(20,4)) END AS d0,
    CASE WHEN r.cells[list_position(h.labels, 'D+1')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'D+1')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'D+1')]."text") AS DECIMAL(20,4)) END AS d1,
    CASE WHEN r.cells[list_position(h.labels, 'D+2')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'D+2')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'D+2')]."text") AS DECIMAL(20,4)) END AS d2,
    CASE WHEN r.cells[list_position(h.labels, 'D+3')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'D+3')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'D+3')]."text") AS DECIMAL(20,4)) END AS d3,
    CASE WHEN r.cells[list_position(h.labels, 'Total')].kind IN ('number', 'date') OR regexp_full_match(trim(r.cells[list_position(h.labels, 'Total')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(r.cells[list_position(h.labels, 'Total')]."text") AS DECIMAL(20,4)) END AS saldo_total,
    CAST(try_strptime(split_part(files.file_name, '_', 2), '%Y%m%d') AS DATE) AS data_saldo
FROM report_rows r JOIN files USING (file_path) LEFT JOIN h USING (file_path)
WHERE r.row_num > 1
