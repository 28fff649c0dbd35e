WITH ordered AS (
  SELECT transaction_id, transaction_date,
         lag(transaction_date) OVER (
           PARTITION BY from_address ORDER BY transaction_date, transaction_id) AS prev_date
  FROM crypto_transactions
  WHERE from_address IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT transaction_id FROM ordered
WHERE prev_date IS NOT NULL AND epoch_us(transaction_date) - epoch_us(prev_date) < 600000000
