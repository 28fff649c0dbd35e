WITH grouped AS (
  SELECT transaction_id, alert_type,
         arg_min({'alert_id': alert_id, 'alert_date': alert_date, 'risk_score': risk_score},
                 (alert_date IS NULL, alert_date, alert_id)) AS first_copy,
         count(*) AS copies,
         count(DISTINCT risk_score) AS scores,
         coalesce(bool_or(risk_score IS NOT NULL
                          AND (CASE WHEN risk_score >= 70 THEN 'High Risk' ELSE 'Moderate Risk' END) <> alert_type), false)
           AS tier_mismatch
  FROM crypto_alerts
  WHERE transaction_id IS NOT NULL AND alert_type IS NOT NULL
  GROUP BY transaction_id, alert_type
)
SELECT transaction_id, alert_type, first_copy.alert_id AS alert_id, first_copy.alert_date AS alert_date,
       first_copy.risk_score AS risk_score, copies, scores, tier_mismatch
FROM grouped
