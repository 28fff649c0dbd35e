SELECT to_address, count(DISTINCT from_address) AS senders, count(*) AS transfers,
       CAST(sum(value_usd) AS DECIMAL(28, 8)) AS total_value_usd,
       min(transaction_date) AS first_at, max(transaction_date) AS last_at
FROM crypto_transactions
WHERE to_address IS NOT NULL AND from_address IS NOT NULL
GROUP BY to_address
HAVING count(DISTINCT from_address) >= 5
