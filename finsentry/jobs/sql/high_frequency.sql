WITH counted AS (
  SELECT transaction_id,
         count(*) OVER (PARTITION BY account_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)) AS n
  FROM transactions
)
SELECT transaction_id, 'High Frequency' AS alert_type FROM counted WHERE n > 10
