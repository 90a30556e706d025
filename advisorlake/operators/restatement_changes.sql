-- restatement_changes: per client, stored rows of the newest position report's month against
-- the file's rows in it. Uses the views latest_file, route_reports and clean_positions_report.
WITH target AS (
    SELECT l.file_path, CAST(date_trunc('month', r.data_date) AS DATE) AS m
    FROM latest_file l JOIN route_reports r USING (file_path)
    WHERE l.report = 'positivador' AND r.data_date IS NOT NULL
      AND l.file_path IN (SELECT file_path FROM report_rows)
),
stored AS (
    SELECT p.codigo_cliente, COUNT(*) AS n, SUM(COALESCE(p.net_em_m, 0)) AS net
    FROM positions p JOIN target t ON CAST(date_trunc('month', p.data_posicao) AS DATE) = t.m
    WHERE p.codigo_cliente IS NOT NULL
    GROUP BY p.codigo_cliente
),
incoming AS (
    SELECT c.codigo_cliente, COUNT(*) AS n, SUM(COALESCE(c.net_em_m, 0)) AS net
    FROM clean_positions_report c JOIN target t USING (file_path)
    WHERE c.codigo_cliente IS NOT NULL AND CAST(date_trunc('month', c.data_posicao) AS DATE) = t.m
    GROUP BY c.codigo_cliente
)
SELECT COALESCE(s.codigo_cliente, i.codigo_cliente) AS codigo_cliente,
       COALESCE(s.n, 0) AS stored_rows, COALESCE(i.n, 0) AS file_rows,
       COALESCE(s.net, 0) AS stored_net, COALESCE(i.net, 0) AS file_net,
       CASE WHEN COALESCE(s.n, 0) = 0 THEN 'added' WHEN COALESCE(i.n, 0) = 0 THEN 'removed'
            WHEN s.n <> i.n OR s.net <> i.net THEN 'changed' ELSE 'unchanged' END AS status
FROM stored s FULL OUTER JOIN incoming i ON s.codigo_cliente = i.codigo_cliente
