WITH scored AS (SELECT Class AS label, -V14 AS score FROM cards WHERE V14 IS NOT NULL AND NOT isnan(V14)),
ranked AS (
  SELECT label, rank() OVER (ORDER BY score) - 1 + (count(*) OVER (PARTITION BY score)) / 2.0 AS below,
         rank() OVER (PARTITION BY label ORDER BY score) - 1 + (count(*) OVER (PARTITION BY label, score)) / 2.0 AS below_own,
         count(*) OVER (PARTITION BY label) AS own, count(*) OVER () AS n
  FROM scored
),
placed AS (
  SELECT label, own, CASE WHEN label = 1 THEN (below - below_own) / (n - own) ELSE 1 - (below - below_own) / (n - own) END AS placement
  FROM ranked
),
totals AS (
  SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
         avg(placement) FILTER (WHERE label = 1) AS auc,
         sqrt(var_samp(placement) FILTER (WHERE label = 1) / positives + var_samp(placement) FILTER (WHERE label = 0) / negatives) AS std_error
  FROM placed
)
SELECT positives, negatives, auc, std_error, greatest(0, auc - 1.96 * std_error) AS lower, least(1, auc + 1.96 * std_error) AS upper
FROM totals
