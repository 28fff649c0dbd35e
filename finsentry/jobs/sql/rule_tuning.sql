WITH base AS (
  SELECT transaction_id, account_id, amount, country IN ('North Korea', 'Iran', 'Afghanistan', 'Syria', 'Sudan', 'Yemen', 'Venezuela', 'Iraq', 'Myanmar', 'Libya') AS risky,
         epoch_us(transaction_date) // 1000000 - lag(epoch_us(transaction_date) // 1000000) OVER (
           PARTITION BY account_id ORDER BY transaction_date NULLS FIRST, transaction_id) AS gap,
         count(*) OVER (PARTITION BY account_id, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE)) AS day_n,
         account_id IS NOT NULL AND payee_id IS NOT NULL AND count(*) OVER (PARTITION BY account_id, payee_id) = 1 AS once
  FROM transactions
),
usual AS (
  SELECT *, coalesce(risky, false)::INT + once::INT AS fixed, coalesce(gap < 60, false)::INT AS rapid,
         coalesce(CAST(trunc(amount) AS BIGINT) % 1000 = 0, false)::INT AS round_n, (day_n > 10)::INT AS busy
  FROM base
),
tried(alert_type, setting) AS (
  VALUES ('Rapid Succession', 10), ('Rapid Succession', 30), ('Rapid Succession', 60), ('Rapid Succession', 300),
         ('Round Amount', 100), ('Round Amount', 500), ('Round Amount', 1000), ('Round Amount', 5000),
         ('High Frequency', 5), ('High Frequency', 10), ('High Frequency', 20), ('High Frequency', 50),
         ('Large Amount', 5000), ('Large Amount', 10000), ('Large Amount', 20000), ('Large Amount', 50000)
),
hits AS (
  SELECT alert_type, setting, transaction_id, account_id,
         fixed + rapid + round_n + busy
           - CASE alert_type WHEN 'Rapid Succession' THEN rapid WHEN 'Round Amount' THEN round_n WHEN 'High Frequency' THEN busy ELSE 0 END AS others
  FROM usual, tried
  WHERE CASE alert_type WHEN 'Rapid Succession' THEN gap < setting WHEN 'Round Amount' THEN CAST(trunc(amount) AS BIGINT) % setting = 0
                        WHEN 'High Frequency' THEN day_n > setting ELSE amount > setting END
)
SELECT t.alert_type, t.setting, count(h.transaction_id) AS hits, count(DISTINCT h.account_id) AS accounts,
       count(h.transaction_id) FILTER (WHERE h.others = 0) AS only_hits
FROM tried t LEFT JOIN hits h USING (alert_type, setting)
GROUP BY t.alert_type, t.setting
