SELECT account_id, payee_id, count(*) AS n FROM transactions GROUP BY account_id, payee_id
