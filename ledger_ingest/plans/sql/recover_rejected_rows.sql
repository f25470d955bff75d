WITH ledger AS (
  SELECT transaction_id FROM txn_ledger
  UNION ALL
  SELECT transaction_id FROM (
  WITH m AS (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mk FROM txn_ledger),
  c AS (
    SELECT f.*, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS rn
    FROM txn_feed f, m
    WHERE f.transaction_date > m.mk AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND bsb IS NOT NULL
      AND account_number IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL)
  SELECT transaction_id, account_id, bsb, account_number, transaction_date, amount, transaction_type,
         merchant_name, merchant_category, merchant_state, description, balance_after, channel, status,
         TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
  FROM c
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.transaction_id = c.transaction_id))),
accounts AS (
  WITH r AS (
    SELECT * FROM acct_feed
    WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND bsb IS NOT NULL AND account_number IS NOT NULL
      AND account_type IS NOT NULL AND open_date IS NOT NULL AND balance IS NOT NULL),
  c AS (
    SELECT account_id,
           first(customer_id ORDER BY file_name, line_no) AS customer_id,
           first(bsb ORDER BY file_name, line_no) AS bsb,
           first(account_number ORDER BY file_name, line_no) AS account_number,
           first(account_type ORDER BY file_name, line_no) AS account_type,
           first(open_date ORDER BY file_name, line_no) AS open_date,
           first(balance ORDER BY file_name DESC, line_no DESC) AS balance,
           first(credit_limit ORDER BY file_name, line_no) AS credit_limit
    FROM r GROUP BY account_id)
  SELECT coalesce(m.account_id, c.account_id) AS account_id,
         CASE WHEN m.account_id IS NOT NULL THEN m.customer_id ELSE c.customer_id END AS customer_id,
         CASE WHEN m.account_id IS NOT NULL THEN m.bsb ELSE c.bsb END AS bsb,
         CASE WHEN m.account_id IS NOT NULL THEN m.account_number ELSE c.account_number END AS account_number,
         CASE WHEN m.account_id IS NOT NULL THEN m.account_type ELSE c.account_type END AS account_type,
         CASE WHEN m.account_id IS NOT NULL THEN m.open_date ELSE c.open_date END AS open_date,
         CASE WHEN c.account_id IS NOT NULL THEN c.balance ELSE m.balance END AS balance,
         CASE WHEN m.account_id IS NOT NULL THEN m.credit_limit ELSE c.credit_limit END AS credit_limit,
         CASE WHEN c.account_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE m.loaded_at END AS loaded_at
  FROM acct_master m FULL OUTER JOIN c ON m.account_id = c.account_id),
owners AS (
  SELECT bsb, account_number, min(account_id) AS owner FROM accounts
  GROUP BY bsb, account_number HAVING count(DISTINCT account_id) = 1),
r AS (
  SELECT f.*, CASE WHEN f.account_id IS NULL THEN o.owner END AS found_account
  FROM txn_feed f LEFT JOIN owners o ON o.bsb = f.bsb AND o.account_number = f.account_number
  WHERE f.transaction_date > (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') FROM txn_ledger)
    AND (f.transaction_id IS NULL OR f.account_id IS NULL OR f.bsb IS NULL OR f.account_number IS NULL
         OR f.amount IS NULL OR f.transaction_type IS NULL)),
k AS (
  SELECT *, transaction_id IS NOT NULL AND coalesce(account_id, found_account) IS NOT NULL AND bsb IS NOT NULL
            AND account_number IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL AS complete
  FROM r)
SELECT file_name, line_no, transaction_id, found_account,
       CASE WHEN NOT complete THEN 'incomplete'
            WHEN transaction_id IN (SELECT transaction_id FROM ledger)
              OR row_number() OVER (PARTITION BY transaction_id, complete ORDER BY file_name, line_no) > 1 THEN 'duplicate'
            ELSE 'loaded' END AS outcome
FROM k
