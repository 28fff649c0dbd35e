SELECT from_address, count(*) AS transfers, CAST(count(DISTINCT to_address) AS DOUBLE) AS approx_receivers
FROM crypto_transactions
WHERE from_address IS NOT NULL
GROUP BY from_address
