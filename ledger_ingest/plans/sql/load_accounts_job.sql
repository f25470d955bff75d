WITH ok AS (
  SELECT * FROM acct_feed
  WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND bsb IS NOT NULL AND account_number IS NOT NULL
    AND account_type IS NOT NULL AND open_date IS NOT NULL AND balance IS NOT NULL),
k AS (SELECT DISTINCT account_id FROM ok)
SELECT (SELECT count(*) FROM acct_feed) AS rows_read,
       (SELECT count(*) FROM acct_feed) - (SELECT count(*) FROM ok) AS rejected,
       (SELECT count(*) FROM k WHERE account_id NOT IN (SELECT account_id FROM acct_master)) AS keys_inserted,
       (SELECT count(*) FROM k WHERE account_id IN (SELECT account_id FROM acct_master)) AS keys_updated,
       (SELECT count(*) FROM acct_master WHERE account_id NOT IN (SELECT account_id FROM k)) AS keys_kept,
       (SELECT count(*) FROM (SELECT account_id FROM k UNION SELECT account_id FROM acct_master)) AS master_rows
