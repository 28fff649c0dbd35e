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
),
components AS (SELECT a AS address, min(b) AS component, count(*) AS size FROM reach GROUP BY a),
summary AS (
  SELECT c.component, max(c.size) AS addresses, count(t.transaction_id) AS transfers,
         CAST(sum(t.value_usd) AS DECIMAL(28, 8)) AS total_value_usd,
         min(t.transaction_date) AS first_at, max(t.transaction_date) AS last_at
  FROM components c
  LEFT JOIN crypto_transactions t ON t.from_address = c.address AND t.to_address IS NOT NULL
  GROUP BY c.component
)
SELECT * FROM summary
