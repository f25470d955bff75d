WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY file_name, line_no) AS rn FROM acct_feed
  WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND bsb IS NOT NULL AND account_number IS NOT NULL
    AND account_type IS NOT NULL AND open_date IS NOT NULL AND balance IS NOT NULL),
j AS (
  SELECT r.account_id, list_filter([
    CASE WHEN r.customer_id IS DISTINCT FROM m.customer_id THEN 'customer_id' END,
    CASE WHEN r.bsb IS DISTINCT FROM m.bsb THEN 'bsb' END,
    CASE WHEN r.account_number IS DISTINCT FROM m.account_number THEN 'account_number' END,
    CASE WHEN r.account_type IS DISTINCT FROM m.account_type THEN 'account_type' END,
    CASE WHEN r.open_date IS DISTINCT FROM m.open_date THEN 'open_date' END,
    CASE WHEN r.credit_limit IS DISTINCT FROM m.credit_limit THEN 'credit_limit' END], lambda x: x IS NOT NULL) AS changed
  FROM r JOIN acct_master m ON r.account_id = m.account_id WHERE r.rn = 1)
SELECT * FROM j WHERE len(changed) > 0
