WITH days AS (
  SELECT account_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS n_transactions, sum(amount) AS total_amount
  FROM transactions
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY account_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)
),
gaps AS (
  SELECT *, lag(day) OVER (PARTITION BY account_id ORDER BY day) AS previous_day FROM days
)
SELECT account_id, day, previous_day, CAST(day - previous_day AS INTEGER) AS gap_days, n_transactions, total_amount
FROM gaps
WHERE day - previous_day > 30
