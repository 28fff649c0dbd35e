WITH b AS (
  SELECT CAST(Class AS INTEGER) AS label, -V14 AS score, CASE WHEN -V14 > 1.5 THEN 1 ELSE 0 END AS predicted
  FROM cards WHERE V14 IS NOT NULL
)
, thresholds AS (SELECT DISTINCT score AS t FROM b),
totals AS (SELECT count(*) FILTER (WHERE label = 1) AS p FROM b)
SELECT t.t AS threshold,
       CAST(count(*) FILTER (WHERE b.label = 1) AS DOUBLE) / count(*) AS precision,
       CASE WHEN max(totals.p) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE b.label = 1) AS DOUBLE) / max(totals.p) END AS recall
FROM thresholds t JOIN b ON b.score >= t.t, totals
GROUP BY t.t
UNION ALL
SELECT NULL, 1.0, 0.0
