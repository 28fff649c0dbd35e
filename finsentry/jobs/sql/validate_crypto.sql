SELECT transaction_id, 'non_positive_amount' AS issue
FROM crypto_transactions WHERE processed = false AND value_usd <= 0
UNION ALL
SELECT transaction_id, 'missing_data' AS issue
FROM crypto_transactions
WHERE processed = false
  AND (transaction_date IS NULL OR value_usd IS NULL OR from_address IS NULL OR to_address IS NULL)
