-- report_parse_errors: non-blank and unparsable cells per file and typed header.
WITH h_positivador AS (
    SELECT rr.file_path, list_transform(rr.cells, lambda c: c."text") AS labels
    FROM report_rows rr
    WHERE rr.row_num = 1 AND regexp_extract(regexp_extract(rr.file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) = 'positivador'
),
kept_positivador AS (
    SELECT r.file_path, r.row_num, r.cells, h.labels
    FROM report_rows r JOIN h_positivador h USING (file_path) WHERE r.row_num > 1
),
h_saldo AS (
    SELECT rr.file_path, list_transform(rr.cells, lambda c: c."text") AS labels
    FROM report_rows rr
    WHERE rr.row_num = 1 AND regexp_extract(regexp_extract(rr.file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) = 'saldo'
),
kept_saldo AS (
    SELECT r.file_path, r.row_num, r.cells, h.labels
    FROM report_rows r JOIN h_saldo h USING (file_path) WHERE r.row_num > 1
),
h_ordens_rf AS (
    SELECT rr.file_path, list_transform(rr.cells, lambda c: c."text") AS labels
    FROM report_rows rr
    WHERE rr.row_num = 1 AND regexp_extract(regexp_extract(rr.file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) = 'ordens_rf'
),
rows_ordens_rf AS (
    SELECT r.file_path, r.row_num, r.cells, h.labels,
        r.cells[list_position(h.labels, 'Data')] IS NULL OR r.cells[list_position(h.labels, 'Data')]."text" IS NULL OR trim(r.cells[list_position(h.labels, 'Data')]."text") = ''
            OR regexp_matches(r.cells[list_position(h.labels, 'Data')]."text", '(?i)(total|nenhum filtro aplicado|filtros aplicados)') AS footer,
        CAST(CASE WHEN r.cells[list_position(h.labels, 'Data')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE) AS order_date
    FROM report_rows r JOIN h_ordens_rf h USING (file_path) WHERE r.row_num > 1
),
kept_ordens_rf AS (
    SELECT x.* FROM rows_ordens_rf x JOIN (
        SELECT file_path, MAX(order_date) FILTER (WHERE NOT footer) AS ref FROM rows_ordens_rf GROUP BY file_path
    ) f USING (file_path)
    WHERE NOT footer AND order_date IS NOT NULL
      AND date_trunc('month', order_date) = date_trunc('month', f.ref)
),
h_ordens_rv AS (
    SELECT rr.file_path, list_transform(rr.cells, lambda c: c."text") AS labels
    FROM report_rows rr
    WHERE rr.row_num = 1 AND regexp_extract(regexp_extract(rr.file_path, '[^/]*$'), '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) = 'ordens_rv'
),
rows_ordens_rv AS (
    SELECT r.file_path, r.row_num, r.cells, h.labels,
        r.cells[list_position(h.labels, 'Data')] IS NULL OR r.cells[list_position(h.labels, 'Data')]."text" IS NULL OR trim(r.cells[list_position(h.labels, 'Data')]."text") = ''
            OR regexp_matches(r.cells[list_position(h.labels, 'Data')]."text", '(?i)(total|nenhum filtro aplicado|filtros aplicados)') AS footer,
        CAST(CASE WHEN r.cells[list_position(h.labels, 'Data')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(r.cells[list_position(h.labels, 'Data')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%Y-%m-%d'), try_strptime(trim(r.cells[list_position(h.labels, 'Data')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE) AS order_date
    FROM report_rows r JOIN h_ordens_rv h USING (file_path) WHERE r.row_num > 1
),
kept_ordens_rv AS (
    SELECT x.* FROM rows_ordens_rv x JOIN (
        SELECT file_path, MAX(order_date) FILTER (WHERE NOT footer) AS ref FROM rows_ordens_rv GROUP BY file_path
    ) f USING (file_path)
    WHERE NOT footer AND order_date IS NOT NULL
      AND date_trunc('month', order_date) = date_trunc('month', f.ref)
)
SELECT h.file_path, 'Assessor' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Assessor')] IS NOT NULL AND x.cells[list_position(x.labels, 'Assessor')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Assessor')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Assessor')] IS NOT NULL AND x.cells[list_position(x.labels, 'Assessor')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Assessor')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Assessor')]."text" IS NULL OR trim(x.cells[list_position(x.labels, 'Assessor')]."text") = '' THEN NULL WHEN starts_with(x.cells[list_position(x.labels, 'Assessor')]."text", 'A') THEN x.cells[list_position(x.labels, 'Assessor')]."text" ELSE 'A' || x.cells[list_position(x.labels, 'Assessor')]."text" END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Assessor') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Cliente' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Cliente')] IS NOT NULL AND x.cells[list_position(x.labels, 'Cliente')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Cliente')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Cliente')] IS NOT NULL AND x.cells[list_position(x.labels, 'Cliente')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Cliente')]."text") <> '') AND (CASE WHEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Cliente')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(x.cells[list_position(x.labels, 'Cliente')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(x.cells[list_position(x.labels, 'Cliente')]."text") AS DECIMAL(38,8)) AS BIGINT) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Cliente') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Data de Cadastro' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data de Cadastro')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data de Cadastro')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data de Cadastro')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data de Cadastro')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data de Cadastro')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data de Cadastro')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Data de Cadastro')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(x.cells[list_position(x.labels, 'Data de Cadastro')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(x.cells[list_position(x.labels, 'Data de Cadastro')]."text"), '%Y-%m-%d'), try_strptime(trim(x.cells[list_position(x.labels, 'Data de Cadastro')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Data de Cadastro') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Data de Nascimento' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data de Nascimento')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data de Nascimento')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data de Nascimento')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data de Nascimento')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data de Nascimento')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data de Nascimento')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Data de Nascimento')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(x.cells[list_position(x.labels, 'Data de Nascimento')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(x.cells[list_position(x.labels, 'Data de Nascimento')]."text"), '%Y-%m-%d'), try_strptime(trim(x.cells[list_position(x.labels, 'Data de Nascimento')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Data de Nascimento') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Aplicação Financeira Declarada Ajustada' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Aplicação Financeira Declarada Ajustada')] IS NOT NULL AND x.cells[list_position(x.labels, 'Aplicação Financeira Declarada Ajustada')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Aplicação Financeira Declarada Ajustada')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Aplicação Financeira Declarada Ajustada')] IS NOT NULL AND x.cells[list_position(x.labels, 'Aplicação Financeira Declarada Ajustada')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Aplicação Financeira Declarada Ajustada')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Aplicação Financeira Declarada Ajustada')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Aplicação Financeira Declarada Ajustada')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Aplicação Financeira Declarada Ajustada')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Aplicação Financeira Declarada Ajustada') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Receita no Mês' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita no Mês')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita no Mês')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita no Mês')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita no Mês')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita no Mês')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita no Mês')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Receita no Mês')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Receita no Mês')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita no Mês')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Receita no Mês') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Receita Bovespa' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita Bovespa')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita Bovespa')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita Bovespa')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita Bovespa')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita Bovespa')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita Bovespa')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Receita Bovespa')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Receita Bovespa')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita Bovespa')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Receita Bovespa') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Receita Futuros' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita Futuros')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita Futuros')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita Futuros')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita Futuros')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita Futuros')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita Futuros')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Receita Futuros')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Receita Futuros')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita Futuros')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Receita Futuros') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Receita RF Bancários' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita RF Bancários')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita RF Bancários')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita RF Bancários')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita RF Bancários')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita RF Bancários')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita RF Bancários')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Receita RF Bancários')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Receita RF Bancários')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita RF Bancários')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Receita RF Bancários') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Receita RF Privados' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita RF Privados')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita RF Privados')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita RF Privados')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita RF Privados')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita RF Privados')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita RF Privados')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Receita RF Privados')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Receita RF Privados')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita RF Privados')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Receita RF Privados') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Receita RF Públicos' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita RF Públicos')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita RF Públicos')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita RF Públicos')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita RF Públicos')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita RF Públicos')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita RF Públicos')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Receita RF Públicos')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Receita RF Públicos')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita RF Públicos')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Receita RF Públicos') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Captação Bruta em M' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação Bruta em M')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação Bruta em M')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação Bruta em M')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação Bruta em M')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação Bruta em M')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação Bruta em M')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Captação Bruta em M')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Captação Bruta em M')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Captação Bruta em M')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Captação Bruta em M') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Resgate em M' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Resgate em M')] IS NOT NULL AND x.cells[list_position(x.labels, 'Resgate em M')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Resgate em M')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Resgate em M')] IS NOT NULL AND x.cells[list_position(x.labels, 'Resgate em M')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Resgate em M')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Resgate em M')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Resgate em M')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Resgate em M')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Resgate em M') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Captação Líquida em M' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação Líquida em M')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação Líquida em M')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação Líquida em M')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação Líquida em M')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação Líquida em M')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação Líquida em M')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Captação Líquida em M')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Captação Líquida em M')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Captação Líquida em M')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Captação Líquida em M') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Captação TED' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação TED')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação TED')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação TED')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação TED')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação TED')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação TED')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Captação TED')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Captação TED')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Captação TED')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Captação TED') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Captação ST' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação ST')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação ST')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação ST')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação ST')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação ST')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação ST')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Captação ST')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Captação ST')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Captação ST')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Captação ST') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Captação OTA' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação OTA')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação OTA')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação OTA')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação OTA')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação OTA')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação OTA')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Captação OTA')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Captação OTA')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Captação OTA')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Captação OTA') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Captação RF' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação RF')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação RF')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação RF')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação RF')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação RF')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação RF')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Captação RF')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Captação RF')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Captação RF')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Captação RF') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Captação TD' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação TD')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação TD')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação TD')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação TD')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação TD')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação TD')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Captação TD')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Captação TD')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Captação TD')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Captação TD') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Captação PREV' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação PREV')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação PREV')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação PREV')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Captação PREV')] IS NOT NULL AND x.cells[list_position(x.labels, 'Captação PREV')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Captação PREV')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Captação PREV')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Captação PREV')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Captação PREV')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Captação PREV') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Net em M 1' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net em M 1')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net em M 1')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net em M 1')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net em M 1')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net em M 1')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net em M 1')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Net em M 1')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Net em M 1')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Net em M 1')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Net em M 1') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Net Em M' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Em M')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Em M')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Em M')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Em M')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Em M')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Em M')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Net Em M')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Net Em M')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Net Em M')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Net Em M') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Net Renda Fixa' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Renda Fixa')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Renda Fixa')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Renda Fixa')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Renda Fixa')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Renda Fixa')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Renda Fixa')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Net Renda Fixa')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Net Renda Fixa')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Net Renda Fixa')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Net Renda Fixa') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Net Fundos Imobiliários' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Fundos Imobiliários')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Fundos Imobiliários')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Fundos Imobiliários')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Fundos Imobiliários')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Fundos Imobiliários')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Fundos Imobiliários')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Net Fundos Imobiliários')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Net Fundos Imobiliários')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Net Fundos Imobiliários')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Net Fundos Imobiliários') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Net Renda Variável' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Renda Variável')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Renda Variável')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Renda Variável')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Renda Variável')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Renda Variável')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Renda Variável')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Net Renda Variável')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Net Renda Variável')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Net Renda Variável')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Net Renda Variável') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Net Fundos' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Fundos')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Fundos')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Fundos')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Fundos')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Fundos')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Fundos')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Net Fundos')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Net Fundos')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Net Fundos')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Net Fundos') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Net Financeiro' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Financeiro')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Financeiro')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Financeiro')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Financeiro')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Financeiro')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Financeiro')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Net Financeiro')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Net Financeiro')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Net Financeiro')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Net Financeiro') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Net Previdência' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Previdência')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Previdência')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Previdência')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Previdência')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Previdência')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Previdência')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Net Previdência')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Net Previdência')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Net Previdência')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Net Previdência') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Net Outros' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Outros')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Outros')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Outros')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Net Outros')] IS NOT NULL AND x.cells[list_position(x.labels, 'Net Outros')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Net Outros')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Net Outros')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Net Outros')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Net Outros')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Net Outros') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Receita Aluguel' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita Aluguel')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita Aluguel')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita Aluguel')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita Aluguel')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita Aluguel')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita Aluguel')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Receita Aluguel')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Receita Aluguel')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita Aluguel')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Receita Aluguel') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Receita Complemento Pacote Corretagem' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita Complemento Pacote Corretagem')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita Complemento Pacote Corretagem')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita Complemento Pacote Corretagem')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita Complemento Pacote Corretagem')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita Complemento Pacote Corretagem')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita Complemento Pacote Corretagem')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Receita Complemento Pacote Corretagem')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Receita Complemento Pacote Corretagem')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita Complemento Pacote Corretagem')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Receita Complemento Pacote Corretagem') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Data Posição' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data Posição')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data Posição')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data Posição')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data Posição')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data Posição')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data Posição')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Data Posição')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(x.cells[list_position(x.labels, 'Data Posição')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(x.cells[list_position(x.labels, 'Data Posição')]."text"), '%Y-%m-%d'), try_strptime(trim(x.cells[list_position(x.labels, 'Data Posição')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Data Posição') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Data Atualização' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data Atualização')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data Atualização')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data Atualização')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data Atualização')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data Atualização')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data Atualização')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Data Atualização')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(x.cells[list_position(x.labels, 'Data Atualização')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(x.cells[list_position(x.labels, 'Data Atualização')]."text"), '%Y-%m-%d'), try_strptime(trim(x.cells[list_position(x.labels, 'Data Atualização')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END) IS NULL) AS failed
FROM h_positivador h LEFT JOIN kept_positivador x USING (file_path)
WHERE list_position(h.labels, 'Data Atualização') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Conta' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Conta')] IS NOT NULL AND x.cells[list_position(x.labels, 'Conta')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Conta')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Conta')] IS NOT NULL AND x.cells[list_position(x.labels, 'Conta')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Conta')]."text") <> '') AND (CASE WHEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Conta')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(x.cells[list_position(x.labels, 'Conta')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(x.cells[list_position(x.labels, 'Conta')]."text") AS DECIMAL(38,8)) AS BIGINT) END) IS NULL) AS failed
FROM h_saldo h LEFT JOIN kept_saldo x USING (file_path)
WHERE list_position(h.labels, 'Conta') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Assessor' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Assessor')] IS NOT NULL AND x.cells[list_position(x.labels, 'Assessor')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Assessor')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Assessor')] IS NOT NULL AND x.cells[list_position(x.labels, 'Assessor')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Assessor')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Assessor')]."text" IS NULL OR trim(x.cells[list_position(x.labels, 'Assessor')]."text") = '' THEN NULL WHEN starts_with(x.cells[list_position(x.labels, 'Assessor')]."text", 'A') THEN x.cells[list_position(x.labels, 'Assessor')]."text" ELSE 'A' || x.cells[list_position(x.labels, 'Assessor')]."text" END) IS NULL) AS failed
FROM h_saldo h LEFT JOIN kept_saldo x USING (file_path)
WHERE list_position(h.labels, 'Assessor') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'D0' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'D0')] IS NOT NULL AND x.cells[list_position(x.labels, 'D0')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'D0')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'D0')] IS NOT NULL AND x.cells[list_position(x.labels, 'D0')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'D0')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'D0')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'D0')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'D0')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_saldo h LEFT JOIN kept_saldo x USING (file_path)
WHERE list_position(h.labels, 'D0') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'D+1' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'D+1')] IS NOT NULL AND x.cells[list_position(x.labels, 'D+1')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'D+1')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'D+1')] IS NOT NULL AND x.cells[list_position(x.labels, 'D+1')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'D+1')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'D+1')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'D+1')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'D+1')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_saldo h LEFT JOIN kept_saldo x USING (file_path)
WHERE list_position(h.labels, 'D+1') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'D+2' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'D+2')] IS NOT NULL AND x.cells[list_position(x.labels, 'D+2')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'D+2')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'D+2')] IS NOT NULL AND x.cells[list_position(x.labels, 'D+2')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'D+2')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'D+2')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'D+2')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'D+2')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_saldo h LEFT JOIN kept_saldo x USING (file_path)
WHERE list_position(h.labels, 'D+2') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'D+3' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'D+3')] IS NOT NULL AND x.cells[list_position(x.labels, 'D+3')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'D+3')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'D+3')] IS NOT NULL AND x.cells[list_position(x.labels, 'D+3')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'D+3')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'D+3')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'D+3')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'D+3')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_saldo h LEFT JOIN kept_saldo x USING (file_path)
WHERE list_position(h.labels, 'D+3') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Total' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Total')] IS NOT NULL AND x.cells[list_position(x.labels, 'Total')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Total')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Total')] IS NOT NULL AND x.cells[list_position(x.labels, 'Total')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Total')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Total')].kind IN ('number', 'date') OR regexp_full_match(trim(x.cells[list_position(x.labels, 'Total')]."text"), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Total')]."text") AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_saldo h LEFT JOIN kept_saldo x USING (file_path)
WHERE list_position(h.labels, 'Total') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Data' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data')]."text") <> '') AND (CAST(CASE WHEN x.cells[list_position(x.labels, 'Data')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(x.cells[list_position(x.labels, 'Data')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(x.cells[list_position(x.labels, 'Data')]."text"), '%Y-%m-%d'), try_strptime(trim(x.cells[list_position(x.labels, 'Data')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE)) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'Data') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Cód. assessor' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Cód. assessor')] IS NOT NULL AND x.cells[list_position(x.labels, 'Cód. assessor')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Cód. assessor')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Cód. assessor')] IS NOT NULL AND x.cells[list_position(x.labels, 'Cód. assessor')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Cód. assessor')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Cód. assessor')]."text" IS NULL OR trim(x.cells[list_position(x.labels, 'Cód. assessor')]."text") = '' THEN NULL WHEN starts_with(x.cells[list_position(x.labels, 'Cód. assessor')]."text", 'A') THEN x.cells[list_position(x.labels, 'Cód. assessor')]."text" ELSE 'A' || x.cells[list_position(x.labels, 'Cód. assessor')]."text" END) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'Cód. assessor') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Cód. conta' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Cód. conta')] IS NOT NULL AND x.cells[list_position(x.labels, 'Cód. conta')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Cód. conta')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Cód. conta')] IS NOT NULL AND x.cells[list_position(x.labels, 'Cód. conta')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Cód. conta')]."text") <> '') AND (CASE WHEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Cód. conta')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(x.cells[list_position(x.labels, 'Cód. conta')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(x.cells[list_position(x.labels, 'Cód. conta')]."text") AS DECIMAL(38,8)) AS BIGINT) END) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'Cód. conta') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Vencimento' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Vencimento')] IS NOT NULL AND x.cells[list_position(x.labels, 'Vencimento')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Vencimento')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Vencimento')] IS NOT NULL AND x.cells[list_position(x.labels, 'Vencimento')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Vencimento')]."text") <> '') AND (CAST(CASE WHEN x.cells[list_position(x.labels, 'Vencimento')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(x.cells[list_position(x.labels, 'Vencimento')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(x.cells[list_position(x.labels, 'Vencimento')]."text"), '%Y-%m-%d'), try_strptime(trim(x.cells[list_position(x.labels, 'Vencimento')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE)) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'Vencimento') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Quantidade' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Quantidade')] IS NOT NULL AND x.cells[list_position(x.labels, 'Quantidade')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Quantidade')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Quantidade')] IS NOT NULL AND x.cells[list_position(x.labels, 'Quantidade')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Quantidade')]."text") <> '') AND (CASE WHEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Quantidade')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(x.cells[list_position(x.labels, 'Quantidade')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(x.cells[list_position(x.labels, 'Quantidade')]."text") AS DECIMAL(38,8)) AS BIGINT) END) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'Quantidade') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Volume' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Volume')] IS NOT NULL AND x.cells[list_position(x.labels, 'Volume')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Volume')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Volume')] IS NOT NULL AND x.cells[list_position(x.labels, 'Volume')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Volume')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Volume')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Volume')]."text") AS DECIMAL(20,4)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Volume')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'Volume') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Receita a dividir' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita a dividir')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita a dividir')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita a dividir')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Receita a dividir')] IS NOT NULL AND x.cells[list_position(x.labels, 'Receita a dividir')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Receita a dividir')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Receita a dividir')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Receita a dividir')]."text") AS DECIMAL(20,4)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Receita a dividir')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'Receita a dividir') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'PU Cliente' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'PU Cliente')] IS NOT NULL AND x.cells[list_position(x.labels, 'PU Cliente')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'PU Cliente')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'PU Cliente')] IS NOT NULL AND x.cells[list_position(x.labels, 'PU Cliente')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'PU Cliente')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'PU Cliente')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'PU Cliente')]."text") AS DECIMAL(20,8)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'PU Cliente')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,8)) END) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'PU Cliente') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'PU TMR' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'PU TMR')] IS NOT NULL AND x.cells[list_position(x.labels, 'PU TMR')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'PU TMR')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'PU TMR')] IS NOT NULL AND x.cells[list_position(x.labels, 'PU TMR')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'PU TMR')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'PU TMR')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'PU TMR')]."text") AS DECIMAL(20,8)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'PU TMR')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,8)) END) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'PU TMR') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Taxa Cliente' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Taxa Cliente')] IS NOT NULL AND x.cells[list_position(x.labels, 'Taxa Cliente')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Taxa Cliente')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Taxa Cliente')] IS NOT NULL AND x.cells[list_position(x.labels, 'Taxa Cliente')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Taxa Cliente')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Taxa Cliente')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Taxa Cliente')]."text") AS DECIMAL(20,8)) ELSE CAST(TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Taxa Cliente')]."text", 'R\$|\s|%', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(30,10)) * 0.01 AS DECIMAL(20,8)) END) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'Taxa Cliente') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Taxa TMR' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Taxa TMR')] IS NOT NULL AND x.cells[list_position(x.labels, 'Taxa TMR')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Taxa TMR')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Taxa TMR')] IS NOT NULL AND x.cells[list_position(x.labels, 'Taxa TMR')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Taxa TMR')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Taxa TMR')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Taxa TMR')]."text") AS DECIMAL(20,8)) ELSE CAST(TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Taxa TMR')]."text", 'R\$|\s|%', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(30,10)) * 0.01 AS DECIMAL(20,8)) END) IS NULL) AS failed
FROM h_ordens_rf h LEFT JOIN kept_ordens_rf x USING (file_path)
WHERE list_position(h.labels, 'Taxa TMR') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Conta' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Conta')] IS NOT NULL AND x.cells[list_position(x.labels, 'Conta')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Conta')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Conta')] IS NOT NULL AND x.cells[list_position(x.labels, 'Conta')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Conta')]."text") <> '') AND (CASE WHEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Conta')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(x.cells[list_position(x.labels, 'Conta')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(x.cells[list_position(x.labels, 'Conta')]."text") AS DECIMAL(38,8)) AS BIGINT) END) IS NULL) AS failed
FROM h_ordens_rv h LEFT JOIN kept_ordens_rv x USING (file_path)
WHERE list_position(h.labels, 'Conta') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Cod A' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Cod A')] IS NOT NULL AND x.cells[list_position(x.labels, 'Cod A')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Cod A')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Cod A')] IS NOT NULL AND x.cells[list_position(x.labels, 'Cod A')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Cod A')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Cod A')]."text" IS NULL OR trim(x.cells[list_position(x.labels, 'Cod A')]."text") = '' THEN NULL WHEN starts_with(x.cells[list_position(x.labels, 'Cod A')]."text", 'A') THEN x.cells[list_position(x.labels, 'Cod A')]."text" ELSE 'A' || x.cells[list_position(x.labels, 'Cod A')]."text" END) IS NULL) AS failed
FROM h_ordens_rv h LEFT JOIN kept_ordens_rv x USING (file_path)
WHERE list_position(h.labels, 'Cod A') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Qtd' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Qtd')] IS NOT NULL AND x.cells[list_position(x.labels, 'Qtd')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Qtd')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Qtd')] IS NOT NULL AND x.cells[list_position(x.labels, 'Qtd')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Qtd')]."text") <> '') AND (CASE WHEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Qtd')]."text") AS DECIMAL(38,8)) = floor(TRY_CAST(trim(x.cells[list_position(x.labels, 'Qtd')]."text") AS DECIMAL(38,8))) THEN CAST(TRY_CAST(trim(x.cells[list_position(x.labels, 'Qtd')]."text") AS DECIMAL(38,8)) AS BIGINT) END) IS NULL) AS failed
FROM h_ordens_rv h LEFT JOIN kept_ordens_rv x USING (file_path)
WHERE list_position(h.labels, 'Qtd') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Corretagem' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Corretagem')] IS NOT NULL AND x.cells[list_position(x.labels, 'Corretagem')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Corretagem')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Corretagem')] IS NOT NULL AND x.cells[list_position(x.labels, 'Corretagem')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Corretagem')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Corretagem')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Corretagem')]."text") AS DECIMAL(20,4)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Corretagem')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_ordens_rv h LEFT JOIN kept_ordens_rv x USING (file_path)
WHERE list_position(h.labels, 'Corretagem') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Volume Negociado' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Volume Negociado')] IS NOT NULL AND x.cells[list_position(x.labels, 'Volume Negociado')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Volume Negociado')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Volume Negociado')] IS NOT NULL AND x.cells[list_position(x.labels, 'Volume Negociado')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Volume Negociado')]."text") <> '') AND (CASE WHEN x.cells[list_position(x.labels, 'Volume Negociado')].kind IN ('number', 'date') THEN TRY_CAST(trim(x.cells[list_position(x.labels, 'Volume Negociado')]."text") AS DECIMAL(20,4)) ELSE TRY_CAST(replace(regexp_replace(regexp_replace(x.cells[list_position(x.labels, 'Volume Negociado')]."text", 'R\$|\s', '', 'g'), '\.', '', 'g'), ',', '.') AS DECIMAL(20,4)) END) IS NULL) AS failed
FROM h_ordens_rv h LEFT JOIN kept_ordens_rv x USING (file_path)
WHERE list_position(h.labels, 'Volume Negociado') IS NOT NULL
GROUP BY h.file_path
UNION ALL
SELECT h.file_path, 'Data' AS header,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data')]."text") <> '')) AS cells,
    COUNT(x.row_num) FILTER (WHERE (x.cells[list_position(x.labels, 'Data')] IS NOT NULL AND x.cells[list_position(x.labels, 'Data')]."text" IS NOT NULL AND trim(x.cells[list_position(x.labels, 'Data')]."text") <> '') AND (CAST(CASE WHEN x.cells[list_position(x.labels, 'Data')].kind IN ('number', 'date') THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(TRY_CAST(x.cells[list_position(x.labels, 'Data')]."text" AS DECIMAL(20,10)) * 86400) AS BIGINT)) ELSE CAST(COALESCE(try_strptime(trim(x.cells[list_position(x.labels, 'Data')]."text"), '%Y-%m-%d'), try_strptime(trim(x.cells[list_position(x.labels, 'Data')]."text"), '%d/%m/%Y')) AS TIMESTAMP) END AS DATE)) IS NULL) AS failed
FROM h_ordens_rv h LEFT JOIN kept_ordens_rv x USING (file_path)
WHERE list_position(h.labels, 'Data') IS NOT NULL
GROUP BY h.file_path
