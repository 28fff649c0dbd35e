WITH ordered AS (
  SELECT transaction_id,
         epoch_us(transaction_date) // 1000000 AS s,
         lag(epoch_us(transaction_date) // 1000000) OVER (
           PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id) AS prev_s
  FROM transactions
)
SELECT transaction_id, 'Rapid Succession' AS alert_type
FROM ordered
WHERE s IS NOT NULL AND prev_s IS NOT NULL AND s - prev_s < 60
