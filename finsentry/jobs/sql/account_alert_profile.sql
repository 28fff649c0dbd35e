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
per_tx AS (
  SELECT transaction_id,
         bool_or(alert_type = 'High-Risk Country') AS hrc, bool_or(alert_type = 'Rapid Succession') AS rs,
         bool_or(alert_type = 'Round Amount') AS ra, bool_or(alert_type = 'High Frequency') AS hf,
         bool_or(alert_type = 'New Payee') AS np
  FROM hits GROUP BY transaction_id
)
SELECT t.account_id, count(*) AS n_transactions,
       count(*) FILTER (WHERE p.hrc) AS high_risk_country, count(*) FILTER (WHERE p.rs) AS rapid_succession,
       count(*) FILTER (WHERE p.ra) AS round_amount, count(*) FILTER (WHERE p.hf) AS high_frequency,
       count(*) FILTER (WHERE p.np) AS new_payee, count(p.transaction_id) AS flagged_transactions
FROM transactions t LEFT JOIN per_tx p ON p.transaction_id = t.transaction_id
GROUP BY t.account_id
