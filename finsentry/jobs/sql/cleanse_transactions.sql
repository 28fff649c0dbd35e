WITH combined AS (
SELECT transaction_id, account_id,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       CASE WHEN transaction_date IS NULL OR transaction_date = '' THEN NULL
            ELSE timezone('UTC', strptime(transaction_date, '%Y-%m-%d %H:%M:%S')) END AS transaction_date,
       transaction_type, country, payee_id, channel, memo, CAST(NULL AS BOOLEAN) AS processed
FROM compliance_feed
UNION ALL
SELECT transaction_id, account_id, CAST(amount AS DOUBLE) AS amount, transaction_date,
       transaction_type, country, payee_id, CAST(NULL AS VARCHAR) AS channel, CAST(NULL AS VARCHAR) AS memo, processed
FROM transactions
WHERE processed = false
)
SELECT transaction_id, account_id, round_even(amount * 100, 0) / 100 AS amount, transaction_date,
       transaction_type, country, payee_id, channel, memo, processed
FROM combined
WHERE amount > 0
