SELECT transaction_id, 'non_positive_amount' AS issue
FROM transactions WHERE processed = false AND amount <= 0
UNION ALL
SELECT transaction_id, 'missing_data' AS issue
FROM transactions
WHERE processed = false AND (transaction_date IS NULL OR amount IS NULL OR account_id IS NULL)
