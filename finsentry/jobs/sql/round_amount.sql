SELECT transaction_id, 'Round Amount' AS alert_type
FROM transactions
WHERE CAST(trunc(amount) AS BIGINT) % 1000 = 0
