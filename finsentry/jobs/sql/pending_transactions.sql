SELECT * FROM transactions WHERE processed = false
