SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total,
       min(transaction_date) AS first_txn, max(transaction_date) AS last_txn, count(DISTINCT account_id) AS accounts
FROM txn_ledger GROUP BY 1
