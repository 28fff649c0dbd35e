SELECT alert_id, transaction_id, alert_type, alert_date
FROM alerts a
WHERE transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = a.transaction_id)
  AND NOT EXISTS (SELECT 1 FROM transactions_archive r WHERE r.transaction_id = a.transaction_id)
