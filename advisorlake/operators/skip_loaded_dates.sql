-- skip_loaded_dates: unseen snapshot files whose data date is already stored.
WITH d AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
           regexp_extract(regexp_extract(file_path, '[^/]*$'),
                          '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) AS report
    FROM landed_files
),
u AS (
    SELECT file_path, report,
           CAST(try_strptime(split_part(file_name, '_', 2), '%Y%m%d') AS DATE) AS data_date
    FROM d
    WHERE report IN ('positivador', 'saldo')
      AND file_name NOT IN (SELECT nome_arquivo FROM file_ledger)
)
SELECT file_path, report, data_date,
       CASE WHEN data_date IS NULL THEN false
            WHEN report = 'positivador' THEN EXISTS (
                SELECT 1 FROM positions p WHERE CAST(p.data_posicao AS DATE) = u.data_date)
            ELSE EXISTS (SELECT 1 FROM balances b WHERE b.data_saldo = u.data_date) END
           AS already_loaded
FROM u
