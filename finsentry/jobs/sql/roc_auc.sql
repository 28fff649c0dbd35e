WITH b AS (
  SELECT CAST(Class AS INTEGER) AS label, -V14 AS score, CASE WHEN -V14 > 1.5 THEN 1 ELSE 0 END AS predicted
  FROM cards WHERE V14 IS NOT NULL
)
, pos AS (SELECT score, predicted FROM b WHERE label = 1),
neg AS (SELECT score, predicted FROM b WHERE label <> 1)
SELECT 'score' AS "on",
       CAST(avg(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END) AS DOUBLE) AS auc
FROM pos, neg
UNION ALL
SELECT 'label',
       CAST(avg(CASE WHEN pos.predicted > neg.predicted THEN 1.0 WHEN pos.predicted = neg.predicted THEN 0.5 ELSE 0.0 END) AS DOUBLE)
FROM pos, neg
