WITH n AS (
  SELECT f.*, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS rn
  FROM txn_feed f
  WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND bsb IS NOT NULL AND account_number IS NOT NULL
    AND transaction_date IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL),
t AS (
  SELECT account_id, transaction_date, amount, transaction_type, true AS old FROM txn_ledger
  UNION ALL
  SELECT account_id, transaction_date, amount, transaction_type, false FROM n
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.transaction_id = n.transaction_id)),
m AS (
  SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS transactions,
         sum(CASE WHEN upper(trim(transaction_type)) = 'CREDIT' THEN amount ELSE -amount END) AS net,
         coalesce(sum(CASE WHEN upper(trim(transaction_type)) = 'CREDIT' THEN amount ELSE -amount END) FILTER (WHERE old), 0) AS old_net,
         count(*) FILTER (WHERE old) AS old_n
  FROM t GROUP BY ALL),
b AS (
  SELECT m.*, coalesce(a.balance, 0) AS opening FROM m LEFT JOIN acct_master a ON a.account_id = m.account_id)
SELECT account_id, month, transactions,
       opening + sum(net) OVER (PARTITION BY account_id ORDER BY month) AS closing,
       CASE WHEN old_n > 0 THEN opening + sum(old_net) OVER (PARTITION BY account_id ORDER BY month) END AS before
FROM b
