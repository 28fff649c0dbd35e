SELECT transaction_id, 'Round Amount' AS alert_type
FROM transactions
WHERE amount % 1000 = 0
