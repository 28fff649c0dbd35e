WITH RECURSIVE moves AS (
  SELECT * FROM crypto_transactions
  WHERE from_address <> to_address AND value_usd > 0 AND transaction_date IS NOT NULL
),
steps AS (
  SELECT a.transaction_id AS id, b.transaction_id AS next
  FROM moves a JOIN moves b ON b.from_address = a.to_address
    AND b.transaction_date > a.transaction_date
    AND b.transaction_date <= a.transaction_date + INTERVAL 24 HOUR
    AND b.value_usd <= a.value_usd AND b.value_usd * 10 >= a.value_usd * 9
  QUALIFY row_number() OVER (PARTITION BY a.transaction_id
    ORDER BY b.value_usd DESC, b.transaction_date, b.transaction_id) = 1
),
walk(first_id, at_id, transfers) AS (
  SELECT id, next, 2 FROM steps WHERE id NOT IN (SELECT next FROM steps)
  UNION ALL
  SELECT w.first_id, s.next, w.transfers + 1 FROM walk w JOIN steps s ON s.id = w.at_id
)
SELECT w.first_id, w.at_id AS last_id, f.from_address, l.to_address, w.transfers::BIGINT AS transfers,
  f.value_usd AS value_in, l.value_usd AS value_out, f.transaction_date AS started_at, l.transaction_date AS ended_at
FROM walk w
JOIN moves f ON f.transaction_id = w.first_id
JOIN moves l ON l.transaction_id = w.at_id
WHERE w.at_id NOT IN (SELECT id FROM steps)
