WITH RECURSIVE edges AS (
  SELECT from_address AS a, to_address AS b FROM crypto_transactions
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL
  UNION
  SELECT to_address, from_address FROM crypto_transactions
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL
),
reach(a, b) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
)
SELECT a AS address, min(b) AS component, count(*) AS size FROM reach GROUP BY a
