-- register_professions: the list plus unseen professions, ids by first appearance.
WITH seen AS (
    SELECT profissao, MIN(id) AS first_id
    FROM positions
    WHERE profissao IS NOT NULL AND profissao NOT IN (SELECT profissao FROM professions)
    GROUP BY profissao
)
SELECT id, profissao FROM professions
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM professions) + row_number() OVER (ORDER BY first_id),
       profissao
FROM seen
