WITH hits AS (
WITH base AS (
  SELECT *,
         epoch_us(transaction_date) // 1000000 AS s,
         lag(epoch_us(transaction_date) // 1000000) OVER (
           PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id) AS prev_s,
         count(*) OVER (PARTITION BY account_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)) AS day_n
  FROM transactions
),
once AS (
  SELECT account_id, payee_id FROM transactions
  WHERE account_id IS NOT NULL AND payee_id IS NOT NULL
  GROUP BY account_id, payee_id HAVING count(*) = 1
)
SELECT transaction_id, 'High-Risk Country' AS alert_type FROM base
WHERE country IN ('North Korea', 'Iran', 'Afghanistan', 'Syria', 'Sudan', 'Yemen', 'Venezuela', 'Iraq', 'Myanmar', 'Libya')
UNION ALL
SELECT transaction_id, 'Rapid Succession' FROM base WHERE s IS NOT NULL AND prev_s IS NOT NULL AND s - prev_s < 60
UNION ALL
SELECT transaction_id, 'Round Amount' FROM base WHERE CAST(trunc(amount) AS BIGINT) % 1000 = 0
UNION ALL
SELECT transaction_id, 'High Frequency' FROM base WHERE day_n > 10
UNION ALL
SELECT b.transaction_id, 'New Payee' FROM base b JOIN once o ON b.account_id = o.account_id AND b.payee_id = o.payee_id
),
known AS (
  SELECT DISTINCT transaction_id, alert_type FROM alerts
  WHERE transaction_id IS NOT NULL AND alert_type IS NOT NULL
)
SELECT sha256('bank:' || CAST(h.transaction_id AS VARCHAR) || ':' || h.alert_type) AS alert_id,
       h.transaction_id, h.alert_type, TIMESTAMPTZ '2024-02-10 00:00:00+00' AS alert_date
FROM hits h
WHERE EXISTS (SELECT 1 FROM transactions WHERE processed = false)
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.transaction_id = h.transaction_id AND k.alert_type = h.alert_type)
