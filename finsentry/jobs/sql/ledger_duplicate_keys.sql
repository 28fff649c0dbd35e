WITH tagged AS (
  SELECT *, 0 AS archived FROM transactions
  UNION ALL
  SELECT *, 1 AS archived FROM transactions_archive
)
SELECT transaction_id,
       count(*) FILTER (WHERE archived = 0) AS live_copies,
       count(*) FILTER (WHERE archived = 1) AS archive_copies,
       count(DISTINCT (account_id, amount, transaction_date, country, transaction_type, payee_id, processed)) AS distinct_versions
FROM tagged
GROUP BY transaction_id
HAVING count(*) > 1
