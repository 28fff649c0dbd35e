SELECT transaction_id FROM crypto_transactions WHERE value_usd > 10000
