WITH RECURSIVE ends AS (
  SELECT from_address AS a, to_address AS b, coalesce(processed, true) AS stored FROM crypto_transactions
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL
),
edges AS (SELECT a, b, stored FROM ends UNION SELECT b, a, stored FROM ends),
reach(a, b) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
),
old_reach(a, b) AS (
  SELECT DISTINCT a, a FROM edges WHERE stored
  UNION
  SELECT r.a, e.b FROM old_reach r JOIN edges e ON r.b = e.a WHERE e.stored
),
now AS (SELECT a AS address, min(b) AS component FROM reach GROUP BY a),
before AS (SELECT a AS address, min(b) AS first_component FROM old_reach GROUP BY a)
SELECT component, count(*) AS size, count(DISTINCT first_component) AS merged,
  count(*) - count(first_component) AS added
FROM now LEFT JOIN before USING (address)
GROUP BY component
HAVING merged > 1 OR added > 0
