SELECT file_name,
       count(*) AS rows,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE account_id IS NULL) AS null_accounts,
       count(*) FILTER (WHERE transaction_date IS NULL) AS null_dates,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE transaction_type IS NULL) AS null_types,
       count(*) - count(DISTINCT transaction_id)
         - CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END AS duplicate_ids,
       count(*) FILTER (WHERE amount < 0) AS negative,
       count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('DEBIT', 'CREDIT')) AS invalid_types,
       count(*) FILTER (WHERE transaction_date > TIMESTAMP '2025-01-01 00:00:00') AS future
FROM txn_feed GROUP BY file_name
