WITH grouped AS (
  SELECT least(from_address, to_address) AS src, greatest(from_address, to_address) AS dst,
         count(*) AS transfers,
         arg_max({'v': value_usd}, (transaction_date IS NOT NULL, transaction_date, transaction_id)) AS latest
  FROM crypto_transactions
  WHERE from_address IS NOT NULL AND to_address IS NOT NULL
  GROUP BY least(from_address, to_address), greatest(from_address, to_address)
)
SELECT src, dst, transfers, latest.v AS value_usd FROM grouped
