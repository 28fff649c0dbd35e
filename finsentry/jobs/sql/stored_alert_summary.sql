SELECT alert_type, CAST(alert_date AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_alerts,
       count(DISTINCT transaction_id) AS n_transactions,
       count(*) - (count(DISTINCT transaction_id) + CASE WHEN count(*) > count(transaction_id) THEN 1 ELSE 0 END) AS n_repeats
FROM alerts
GROUP BY alert_type, CAST(alert_date AT TIME ZONE 'UTC' AS DATE)
