SELECT account_id, count(*) AS n_transactions, CAST(count(DISTINCT payee_id) AS DOUBLE) AS approx_payees
FROM transactions
WHERE account_id IS NOT NULL
GROUP BY account_id
