WITH bank AS (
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
crypto AS (
WITH RECURSIVE edges AS (
  SELECT from_address AS a, to_address AS b FROM crypto_transactions
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL
  UNION
  SELECT to_address, from_address FROM crypto_transactions
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL
),
reach(a, b) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
),
components AS (SELECT a AS address, min(b) AS component, count(*) AS size FROM reach GROUP BY a),
ordered AS (
  SELECT transaction_id,
         epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER (
           PARTITION BY from_address ORDER BY transaction_date, transaction_id)) AS gap_us
  FROM crypto_transactions
  WHERE from_address IS NOT NULL AND transaction_date IS NOT NULL
),
flags AS (
  SELECT t.transaction_id,
         coalesce(t.value_usd > 10000, false) AS high_value,
         coalesce(t.from_address IN (SELECT address FROM watchlist), false)
           OR coalesce(t.to_address IN (SELECT address FROM watchlist), false) AS watchlist,
         coalesce(o.gap_us < 600000000, false) AS frequent,
         coalesce(t.to_address IS NOT NULL AND c.size > 5, false) AS complex
  FROM crypto_transactions t
  LEFT JOIN ordered o ON o.transaction_id = t.transaction_id
  LEFT JOIN components c ON c.address = t.from_address
),
flagged AS (
  SELECT * FROM flags WHERE high_value OR watchlist OR frequent OR complex
),
scored AS (
  SELECT transaction_id,
         CAST(least((CASE WHEN high_value THEN 30 ELSE 0 END) + (CASE WHEN watchlist THEN 50 ELSE 0 END)
                    + (CASE WHEN complex THEN 20 ELSE 0 END), 100) AS INTEGER) AS risk_score
  FROM flagged
)
SELECT transaction_id, high_value, watchlist, frequent, complex FROM flagged
)
SELECT 'bank' AS ledger, CAST(transaction_id AS VARCHAR) AS transaction_id,
       CASE WHEN transaction_date < TIMESTAMPTZ '2024-01-11 00:00:00+00' THEN 'archive' ELSE 'live' END AS place,
       transaction_id IN (SELECT transaction_id FROM bank) AS alerted
FROM transactions
UNION ALL
SELECT 'crypto', transaction_id,
       CASE WHEN transaction_date < TIMESTAMPTZ '2024-01-11 00:00:00+00' THEN 'archive' ELSE 'live' END,
       transaction_id IN (SELECT transaction_id FROM crypto)
FROM crypto_transactions
