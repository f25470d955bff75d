WITH used AS (
  SELECT bsb FROM acct_master UNION SELECT bsb FROM acct_feed UNION SELECT bsb FROM txn_feed),
acc AS (
  SELECT bsb, count(DISTINCT account_id) AS accounts FROM (
    SELECT bsb, account_id FROM acct_master UNION ALL SELECT bsb, account_id FROM acct_feed) GROUP BY bsb)
SELECT u.bsb, coalesce(acc.accounts, 0) AS accounts,
       (SELECT count(*) FROM txn_feed t WHERE t.bsb = u.bsb) AS transactions
FROM used u LEFT JOIN acc ON acc.bsb = u.bsb
WHERE u.bsb IS NOT NULL AND u.bsb NOT IN (SELECT bsb FROM branch_codes)
