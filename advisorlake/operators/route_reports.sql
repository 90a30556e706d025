-- route_reports: every landed file with its report, target table, data date and export time.
WITH n AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS name FROM landed_files
),
r AS (
    SELECT file_path, name,
           NULLIF(regexp_extract(name, '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1), '')
               AS report
    FROM n
)
SELECT file_path, report,
       CASE report WHEN 'positivador' THEN 'tb_positivador' WHEN 'saldo' THEN 'tb_saldo'
                   WHEN 'ordens_rf' THEN 'tb_ordens_rf' WHEN 'ordens_rv' THEN 'tb_ordens_rv' END
           AS target_table,
       report IS NOT NULL AS accepted,
       CASE WHEN report IN ('positivador', 'saldo')
                THEN CAST(try_strptime(split_part(name, '_', 2), '%Y%m%d') AS DATE)
            WHEN report IN ('ordens_rf', 'ordens_rv')
                THEN CAST(try_strptime(split_part(name, '_', 3), '%Y%m%d') AS DATE) END AS data_date,
       CASE WHEN report IS NOT NULL THEN try_strptime(
           regexp_extract(regexp_replace(name, '\.[^.]*$', ''), '[^_]*$'), '%d-%m-%Y-%H-%M-%S') END
           AS exported_at
FROM r
