-- discover_reports: landed files whose bare name matches a report pattern.
SELECT file_path,
       regexp_extract(file_path, '[^/]*$') AS file_name,
       regexp_extract(regexp_extract(file_path, '[^/]*$'),
                      '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$', 1) AS report,
       modified_at
FROM landed_files
WHERE regexp_matches(regexp_extract(file_path, '[^/]*$'),
                     '^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$')
