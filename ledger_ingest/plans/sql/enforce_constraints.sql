WITH v AS (
  SELECT file_name, line_no, list_filter([
    CASE WHEN transaction_id IS NULL THEN 'transaction_id:null' END,
    CASE WHEN length(transaction_id) > 36 THEN 'transaction_id:length' END,
    CASE WHEN account_id IS NULL THEN 'account_id:null' END,
    CASE WHEN length(account_id) > 20 THEN 'account_id:length' END,
    CASE WHEN bsb IS NULL THEN 'bsb:null' END,
    CASE WHEN length(bsb) > 7 THEN 'bsb:length' END,
    CASE WHEN account_number IS NULL THEN 'account_number:null' END,
    CASE WHEN length(account_number) > 10 THEN 'account_number:length' END,
    CASE WHEN transaction_date IS NULL THEN 'transaction_date:null' END,
    CASE WHEN amount IS NULL THEN 'amount:null' END,
    CASE WHEN transaction_type IS NULL THEN 'transaction_type:null' END,
    CASE WHEN length(transaction_type) > 20 THEN 'transaction_type:length' END,
    CASE WHEN length(merchant_name) > 100 THEN 'merchant_name:length' END,
    CASE WHEN length(merchant_category) > 50 THEN 'merchant_category:length' END,
    CASE WHEN length(merchant_state) > 3 THEN 'merchant_state:length' END,
    CASE WHEN length(channel) > 20 THEN 'channel:length' END,
    CASE WHEN length(status) > 20 THEN 'status:length' END], lambda x: x IS NOT NULL) AS violations
  FROM txn_feed)
SELECT * FROM v WHERE len(violations) > 0
