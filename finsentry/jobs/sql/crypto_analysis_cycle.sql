WITH RECURSIVE batch AS (SELECT * FROM crypto_transactions WHERE processed = false),
edges AS (
  SELECT from_address AS a, to_address AS b FROM batch
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL
  UNION
  SELECT to_address, from_address FROM batch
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
  FROM batch
  WHERE from_address IS NOT NULL AND transaction_date IS NOT NULL
),
flags AS (
  SELECT t.transaction_id,
         coalesce(t.value_usd > 10000, false) AS high_value,
         coalesce(t.from_address IN (SELECT address FROM watchlist), false)
           OR coalesce(t.to_address IN (SELECT address FROM watchlist), false) AS watchlist,
         coalesce(o.gap_us < 600000000, false) AS frequent,
         coalesce(t.to_address IS NOT NULL AND c.size > 5, false) AS complex
  FROM batch t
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
, tiers AS (
  SELECT transaction_id, risk_score, CASE WHEN risk_score >= 70 THEN 'High Risk' ELSE 'Moderate Risk' END AS alert_type
  FROM scored
)
SELECT sha256('crypto:' || t.transaction_id || ':' || t.alert_type) AS alert_id, t.transaction_id, t.alert_type,
       TIMESTAMPTZ '2024-02-10 00:00:00+00' AS alert_date, t.risk_score
FROM tiers t
WHERE NOT EXISTS (SELECT 1 FROM crypto_alerts a WHERE a.transaction_id = t.transaction_id AND a.alert_type = t.alert_type)
