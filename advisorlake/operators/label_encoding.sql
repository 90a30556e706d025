-- label_encoding: position of each distinct advisor and month of advisor_monthly in sorted
-- order; NULL takes the code after the last value. Uses the view advisor_monthly.
WITH a AS (SELECT DISTINCT codigo_assessor AS v FROM advisor_monthly),
m AS (SELECT DISTINCT data_referencia AS v FROM advisor_monthly)
SELECT 'codigo_assessor' AS column_name, v AS value,
    CAST(CASE WHEN v IS NULL THEN (SELECT COUNT(v) FROM a)
         ELSE DENSE_RANK() OVER (ORDER BY v) - 1 END AS INTEGER) AS code
FROM a
UNION ALL
SELECT 'data_referencia', strftime(v, '%Y-%m-%d'),
    CAST(CASE WHEN v IS NULL THEN (SELECT COUNT(v) FROM m)
         ELSE DENSE_RANK() OVER (ORDER BY v) - 1 END AS INTEGER)
FROM m
