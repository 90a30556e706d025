-- changed_files: new or changed files against the ledger's latest entry per name.
WITH d AS (
    SELECT file_path, modified_at, regexp_extract(file_path, '[^/]*$') AS file_name,
           regexp_extract(regexp_extract(file_path, '[^/]*$'),
                          '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) AS report
    FROM landed_files
),
l AS (
    SELECT nome_arquivo, ultima_modificacao
    FROM (SELECT *, row_number() OVER (PARTITION BY nome_arquivo ORDER BY id DESC) AS rn
          FROM file_ledger)
    WHERE rn = 1
)
SELECT d.file_path, d.report, d.modified_at, l.ultima_modificacao AS ledger_modified_at,
       l.ultima_modificacao IS NULL
       OR abs(epoch_us(d.modified_at) - epoch_us(l.ultima_modificacao)) > 1000000 AS should_load
FROM d LEFT JOIN l ON l.nome_arquivo = d.file_name
WHERE d.report <> ''
