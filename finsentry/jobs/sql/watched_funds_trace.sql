WITH RECURSIVE listed AS (SELECT DISTINCT address FROM watchlist),
moves AS (
  SELECT transaction_id, from_address, to_address, value_usd, transaction_date FROM crypto_transactions
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND from_address <> to_address
    AND transaction_date IS NOT NULL AND value_usd > 0
),
tainted AS (
  SELECT m.*, 1 AS hops FROM moves m JOIN listed l ON m.from_address = l.address
  UNION
  SELECT m.*, t.hops + 1 FROM tainted t JOIN moves m ON m.from_address = t.to_address AND m.transaction_date > t.transaction_date
),
once AS (
  SELECT transaction_id, any_value(to_address) AS address, any_value(value_usd) AS value_usd,
         any_value(transaction_date) AS transaction_date, min(hops) AS hops
  FROM tainted GROUP BY transaction_id
)
SELECT address, min(hops) AS hops, min(transaction_date) AS first_at, count(*) AS transfers,
       CAST(sum(value_usd) AS DECIMAL(28, 8)) AS value_usd
FROM once WHERE address NOT IN (SELECT address FROM listed)
GROUP BY address
