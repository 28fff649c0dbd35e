SELECT transaction_id, 'Large Amount' AS alert_type
FROM transactions
WHERE amount > 10000
