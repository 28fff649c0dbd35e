WITH once AS (
  SELECT account_id, payee_id FROM transactions
  WHERE account_id IS NOT NULL AND payee_id IS NOT NULL
  GROUP BY account_id, payee_id HAVING count(*) = 1
)
SELECT t.transaction_id, 'New Payee' AS alert_type
FROM transactions t JOIN once o ON t.account_id = o.account_id AND t.payee_id = o.payee_id
