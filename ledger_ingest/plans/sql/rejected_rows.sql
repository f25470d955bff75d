WITH m AS (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mk FROM txn_ledger),
r AS (
  SELECT file_name, line_no, transaction_id, list_filter([
    CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
    CASE WHEN account_id IS NULL THEN 'account_id' END,
    CASE WHEN bsb IS NULL THEN 'bsb' END,
    CASE WHEN account_number IS NULL THEN 'account_number' END,
    CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN transaction_type IS NULL THEN 'transaction_type' END], lambda x: x IS NOT NULL) AS missing
  FROM txn_feed f, m WHERE f.transaction_date > m.mk)
SELECT * FROM r WHERE len(missing) > 0
