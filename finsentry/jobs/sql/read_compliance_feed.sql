SELECT transaction_id, account_id,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       CASE WHEN transaction_date IS NULL OR transaction_date = '' THEN NULL
            ELSE timezone('UTC', strptime(transaction_date, '%Y-%m-%d %H:%M:%S')) END AS transaction_date,
       transaction_type, country, payee_id, channel, memo
FROM compliance_feed
