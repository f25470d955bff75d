SELECT file_name, line_no, transaction_id, account_id FROM txn_feed f
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM acct_master m WHERE m.account_id = f.account_id)
  AND NOT EXISTS (SELECT 1 FROM acct_feed a WHERE a.account_id = f.account_id)
