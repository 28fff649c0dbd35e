SELECT transaction_id FROM crypto_transactions
WHERE from_address IN (SELECT address FROM watchlist)
   OR to_address IN (SELECT address FROM watchlist)
