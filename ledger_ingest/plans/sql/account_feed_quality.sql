SELECT count(*) AS rows,
       count(*) FILTER (WHERE account_id IS NULL OR customer_id IS NULL OR bsb IS NULL OR account_number IS NULL
                        OR account_type IS NULL OR open_date IS NULL OR balance IS NULL) AS missing_required,
       count(*) - count(DISTINCT account_id)
         - CASE WHEN count(*) FILTER (WHERE account_id IS NULL) > 0 THEN 1 ELSE 0 END AS duplicate_ids,
       count(*) FILTER (WHERE account_type IS NULL OR account_type NOT IN ('SAVINGS', 'TRANSACTION', 'OFFSET')) AS invalid_types,
       count(*) FILTER (WHERE bsb IS NULL OR bsb NOT IN (SELECT bsb FROM branch_codes)) AS unknown_bsb,
       count(*) FILTER (WHERE credit_limit IS NOT NULL AND (account_type IS NULL OR account_type <> 'TRANSACTION'))
         AS limit_without_transaction
FROM acct_feed
