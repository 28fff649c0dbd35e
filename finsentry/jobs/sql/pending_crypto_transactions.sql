SELECT * FROM crypto_transactions WHERE processed = false
