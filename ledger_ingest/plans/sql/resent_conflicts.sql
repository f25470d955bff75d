WITH j AS (
  SELECT f.file_name, f.line_no, f.transaction_id, list_filter([
    CASE WHEN f.account_id IS DISTINCT FROM l.account_id THEN 'account_id' END,
    CASE WHEN f.bsb IS DISTINCT FROM l.bsb THEN 'bsb' END,
    CASE WHEN f.account_number IS DISTINCT FROM l.account_number THEN 'account_number' END,
    CASE WHEN f.transaction_date IS DISTINCT FROM l.transaction_date THEN 'transaction_date' END,
    CASE WHEN f.amount IS DISTINCT FROM l.amount THEN 'amount' END,
    CASE WHEN f.transaction_type IS DISTINCT FROM l.transaction_type THEN 'transaction_type' END,
    CASE WHEN f.merchant_name IS DISTINCT FROM l.merchant_name THEN 'merchant_name' END,
    CASE WHEN f.merchant_category IS DISTINCT FROM l.merchant_category THEN 'merchant_category' END,
    CASE WHEN f.merchant_state IS DISTINCT FROM l.merchant_state THEN 'merchant_state' END,
    CASE WHEN f.description IS DISTINCT FROM l.description THEN 'description' END,
    CASE WHEN f.balance_after IS DISTINCT FROM l.balance_after THEN 'balance_after' END,
    CASE WHEN f.channel IS DISTINCT FROM l.channel THEN 'channel' END,
    CASE WHEN f.status IS DISTINCT FROM l.status THEN 'status' END], lambda x: x IS NOT NULL) AS changed
  FROM txn_feed f JOIN txn_ledger l ON f.transaction_id = l.transaction_id)
SELECT * FROM j WHERE len(changed) > 0
