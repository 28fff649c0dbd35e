SELECT transaction_id, 'High-Risk Country' AS alert_type
FROM transactions
WHERE country IN ('North Korea', 'Iran', 'Afghanistan', 'Syria', 'Sudan', 'Yemen', 'Venezuela', 'Iraq', 'Myanmar', 'Libya')
