-- latest_file: per report, the landed file with the greatest modification time (ties: greater path).
WITH d AS (
    SELECT file_path, modified_at,
           regexp_extract(regexp_extract(file_path, '[^/]*$'),
                          '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) AS report
    FROM landed_files
)
SELECT report, file_path, modified_at
FROM (SELECT *, row_number() OVER (PARTITION BY report ORDER BY modified_at DESC, file_path DESC) AS rn
      FROM d WHERE report <> '')
WHERE rn = 1
