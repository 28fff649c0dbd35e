WITH grouped AS (
  SELECT transaction_id, alert_type,
         arg_min({'alert_id': alert_id, 'alert_date': alert_date}, (alert_date IS NULL, alert_date, alert_id)) AS first_copy,
         count(*) AS copies
  FROM alerts
  WHERE transaction_id IS NOT NULL AND alert_type IS NOT NULL
  GROUP BY transaction_id, alert_type
)
SELECT transaction_id, alert_type, first_copy.alert_id AS alert_id, first_copy.alert_date AS alert_date, copies
FROM grouped
