WITH b AS (
  SELECT CAST(Class AS INTEGER) AS label, -V14 AS score, CASE WHEN -V14 > 1.5 THEN 1 ELSE 0 END AS predicted
  FROM cards WHERE V14 IS NOT NULL
)
SELECT a.actual, p.predicted, count(b.label) AS count
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN b ON b.label = a.actual AND b.predicted = p.predicted
GROUP BY a.actual, p.predicted
