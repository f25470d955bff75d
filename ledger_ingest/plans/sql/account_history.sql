WITH c AS (
  SELECT account_id,
         first(customer_id ORDER BY file_name, line_no) AS customer_id,
         first(bsb ORDER BY file_name, line_no) AS bsb,
         first(account_number ORDER BY file_name, line_no) AS account_number,
         first(account_type ORDER BY file_name, line_no) AS account_type,
         first(open_date ORDER BY file_name, line_no) AS open_date,
         first(balance ORDER BY file_name DESC, line_no DESC) AS balance,
         first(credit_limit ORDER BY file_name, line_no) AS credit_limit
  FROM acct_feed
  WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND bsb IS NOT NULL AND account_number IS NOT NULL
    AND account_type IS NOT NULL AND open_date IS NOT NULL AND balance IS NOT NULL
  GROUP BY account_id),
n AS (
  SELECT c.*, m.account_id IS NOT NULL AS known
  FROM c LEFT JOIN acct_master m ON m.account_id = c.account_id
  WHERE m.account_id IS NULL OR m.customer_id IS DISTINCT FROM c.customer_id OR m.bsb IS DISTINCT FROM c.bsb
     OR m.account_number IS DISTINCT FROM c.account_number OR m.account_type IS DISTINCT FROM c.account_type
     OR m.open_date IS DISTINCT FROM c.open_date OR m.balance IS DISTINCT FROM c.balance
     OR m.credit_limit IS DISTINCT FROM c.credit_limit)
SELECT account_id, 1 AS version, customer_id, bsb, account_number, account_type, open_date, balance, credit_limit,
       loaded_at AS valid_from,
       CASE WHEN account_id IN (SELECT account_id FROM n) THEN TIMESTAMP '2025-01-01 00:00:00' END AS valid_to
FROM acct_master
UNION ALL
SELECT account_id, CASE WHEN known THEN 2 ELSE 1 END, customer_id, bsb, account_number, account_type, open_date, balance,
       credit_limit, TIMESTAMP '2025-01-01 00:00:00', NULL
FROM n
