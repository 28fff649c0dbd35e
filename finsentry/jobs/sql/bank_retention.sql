SELECT * FROM transactions WHERE transaction_date < TIMESTAMPTZ '2024-01-11 00:00:00+00'
