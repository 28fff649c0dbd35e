SELECT account_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_transactions,
       count(*) FILTER (WHERE amount >= 9000 AND amount < 10000) AS n_near_limit,
       CAST(sum(amount) FILTER (WHERE amount >= 9000 AND amount < 10000) AS DECIMAL(28, 2)) AS near_limit_total
FROM transactions
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY account_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)
HAVING count(*) FILTER (WHERE amount >= 9000 AND amount < 10000) >= 2
   AND sum(amount) FILTER (WHERE amount >= 9000 AND amount < 10000) > 10000
