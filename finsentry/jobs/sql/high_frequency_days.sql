SELECT account_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_transactions, sum(amount) AS total_amount,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM transactions
GROUP BY account_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)
HAVING count(*) > 10
