SELECT alert_id,
       concat_ws(', ',
                 CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                 CASE WHEN alert_id IS NULL THEN 'alert_id' END,
                 CASE WHEN alert_type IS NULL THEN 'alert_type' END) AS missing
FROM alerts
WHERE transaction_id IS NULL OR alert_id IS NULL OR alert_type IS NULL
