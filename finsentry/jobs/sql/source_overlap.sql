WITH feed AS (
  SELECT transaction_id, count(*) AS feed_copies FROM compliance_feed
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id
),
ledger AS (
  SELECT transaction_id, count(*) AS ledger_copies FROM transactions
  WHERE processed = false GROUP BY transaction_id
)
SELECT f.transaction_id, f.feed_copies, l.ledger_copies
FROM feed f JOIN ledger l ON f.transaction_id = l.transaction_id
