WITH w AS (SELECT DISTINCT address FROM watchlist),
touches AS (
  SELECT w.address, 1 AS o, 0 AS i, t.value_usd AS v_out, CAST(NULL AS DECIMAL(18, 8)) AS v_in,
         t.to_address AS other, t.transaction_date
  FROM w JOIN crypto_transactions t ON t.from_address = w.address
  UNION ALL
  SELECT w.address, 0, 1, NULL, t.value_usd, t.from_address, t.transaction_date
  FROM w JOIN crypto_transactions t ON t.to_address = w.address
)
SELECT w.address,
       coalesce(sum(o), 0) AS transfers_out, coalesce(sum(i), 0) AS transfers_in,
       CAST(coalesce(sum(v_out), 0) AS DECIMAL(28, 8)) AS value_out,
       CAST(coalesce(sum(v_in), 0) AS DECIMAL(28, 8)) AS value_in,
       count(DISTINCT other) FILTER (WHERE other <> w.address) AS counterparties,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM w LEFT JOIN touches USING (address)
GROUP BY w.address
