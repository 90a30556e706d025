-- clean_fixed_income_report: typed orders of each file's latest month, footers and undated rows dropped.
WITH files AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name
    FROM landed_files
    WHERE regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) = 'ordens_rf'
),
h AS (
    SELECT rr.file_path, list_transform(rr.cells, lambda c: c."text") AS labels
    FROM report_rows rr JOIN files USING (file_path) WHERE rr.row_num = 1
),
rows AS (
    SELECT r.*, h.labels,
        r.cells[list_position(h.labels, 'Data')] IS NULL OR r.cells[list_position(h.labels, 'Data')]."text" IS NULL OR trim(r.cells[list_position(h.labels, 'Data')]."text") = ''
            OR regexp_matches(r.cells[list_position(h.labels, 'Data')]."text", '(?i)(total|nenhum filtro aplicado|filtros aplicados)')
            AS footer,
        CAST(CASE WHEN r.cells[list_position(h.labels, 'Data')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE) AS order_date
    FROM report_rows r JOIN files USING (file_path) LEFT JOIN h USING (file_path)
    WHERE r.row_num > 1
),
ref AS (
    SELECT file_path, MAX(order_date) FILTER (WHERE NOT footer) AS reference_date
    FROM rows GROUP BY file_path
),
reasoned AS (
    SELECT rows.*, ref.reference_date,
        CASE WHEN footer THEN 'footer'
             WHEN order_date IS NULL THEN 'invalid_date'
             WHEN date_trunc('month', order_date) <> date_trunc('month', ref.reference_date)
                 THEN 'outside_month' END AS reason
    FROM rows JOIN ref USING (file_path)
)
SELECT x.file_path, x.row_num,
    CAST(CASE WHEN x.cells[list_position(x.labels, 'Data')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(x.cells[list_position(x.labels, 'Data')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(x.cells[list_position(x.labels, 'Data')]."text"), '%Y-%m-%d'), try_strptime(trim(x.cells[list_position(x.labels, 'Data')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE) AS data_ordem,
    CASE WHEN x.cells[list_position(x.labels, 'Cód. assessor')]."text" IS NULL OR trim(x.cells[list_position(x.labels, 'Cód. assessor')]."text") = '' THEN NULL WHEN starts_with(x.cells[list_position(x.labels, 'Cód. assessor')]."text", 'A') THEN x.cells[list_position(x.labels, 'Cód. assessor')]."text" ELSE 'A' || x.cells[list_position(x.labels, 'Cód. assessor')]."text" END AS codigo_assessor,
    CASE WHEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Cód. conta')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(x.cells[list_position(x.labels, 'Cód. conta')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(x.cells[list_position(x.labels, 'Cód. conta')]."text") AS DECIMAL(38,8)) AS BIGINT) END AS codigo_cliente,
    x.cells[list_position(x.labels, 'Tipo ativo')]."text" AS tipo_ativo,
    x.cells[list_position(x.labels, 'Ticker')]."text" AS ticker,
    x.cells[list_position(x.labels, 'Nome papel')]."text" AS nome_papel,
    x.cells[list_position(x.labels, 'Indexador')]."text" AS indexador,
    CAST(CASE WHEN x.cells[list_position(x.labels, 'Vencimento')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(x.cells[list_position(x.labels, 'Vencimento')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(x.cells[list_position(x.labels, 'Vencimento')]."text"), '%Y-%m-%d'), try_strptime(trim(x.cells[list_position(x.labels, 'Vencimento')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE) AS data_vencimento,
    x.cells[list_position(x.labels, 'Tipo operação')]."text" AS tipo_operacao,
    CASE WHEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Quantidade')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(x.cells[list_position(x.labels, 'Quantidade')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(x.cells[list_position(x.labels, 'Quantidade')]."text") AS DECIMAL(38,8)) AS BIGINT) END AS quantidade,
    CASE WHEN x.cells[list_position(x.labels, 'Volume')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Volume')]."text") AS DECIMAL(20,4)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Volume')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,4)) END AS volume,
    CASE WHEN x.cells[list_position(x.labels, 'Receita a dividir')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita a dividir')]."text") AS DECIMAL(20,4)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Receita a dividir')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,4)) END AS receita_a_dividir,
    CASE WHEN x.cells[list_position(x.labels, 'PU Cliente')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'PU Cliente')]."text") AS DECIMAL(20,8)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'PU Cliente')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,8)) END AS pu_cliente,
    CASE WHEN x.cells[list_position(x.labels, 'PU TMR')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'PU TMR')]."text") AS DECIMAL(20,8)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'PU TMR')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,8)) END AS pu_tmr,
    CASE WHEN x.cells[list_position(x.labels, 'Taxa Cliente')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Taxa Cliente')]."text") AS DECIMAL(20,8)) ELSE CAST(TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Taxa Cliente')]."text", 'R\$|\s|%', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(30,10)) * 0.01 AS DECIMAL(20,8)) END AS taxa_cliente,
    CASE WHEN x.cells[list_position(x.labels, 'Taxa TMR')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Taxa TMR')]."text") AS DECIMAL(20,8)) ELSE CAST(TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Taxa TMR')]."text", 'R\$|\s|%', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(30,10)) * 0.01 AS DECIMAL(20,8)) END AS taxa_tmr
FROM reasoned x
WHERE x.reason IS NULL
