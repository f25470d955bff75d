WITH stated AS (
  SELECT account_id, arg_max(balance, (file_name, line_no)) AS stated
  FROM acct_feed
  WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND bsb IS NOT NULL AND account_number IS NOT NULL
    AND account_type IS NOT NULL AND open_date IS NOT NULL AND balance IS NOT NULL
  GROUP BY account_id
), moved AS (
  SELECT account_id, sum(CASE WHEN upper(trim(transaction_type)) = 'CREDIT' THEN amount ELSE -amount END) AS moved
  FROM txn_ledger GROUP BY account_id
)
SELECT account_id, stated, CAST(balance + coalesce(moved, 0) AS DECIMAL(22, 2)) AS expected,
       CAST(stated - (balance + coalesce(moved, 0)) AS DECIMAL(22, 2)) AS drift
FROM stated JOIN acct_master USING (account_id) LEFT JOIN moved USING (account_id)
WHERE stated <> balance + coalesce(moved, 0)
