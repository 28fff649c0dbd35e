WITH b AS (
  SELECT CAST(Class AS INTEGER) AS label, -V14 AS score, CASE WHEN -V14 > 1.5 THEN 1 ELSE 0 END AS predicted
  FROM cards WHERE V14 IS NOT NULL
)
, c AS (
  SELECT count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp
  FROM b
),
m AS (
  SELECT tn, fp, fn, tp,
         coalesce(tn / nullif(CAST(tn + fn AS DOUBLE), 0), 0) AS p0, coalesce(tn / nullif(CAST(tn + fp AS DOUBLE), 0), 0) AS r0,
         coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS p1, coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS r1,
         tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n
  FROM c
),
f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
         coalesce(s0 / nullif(CAST(n AS DOUBLE), 0), 0) AS w0, coalesce(s1 / nullif(CAST(n AS DOUBLE), 0), 0) AS w1
  FROM m
)
SELECT '0' AS name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tn + tp) / nullif(CAST(n AS DOUBLE), 0), 0), n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n FROM f
