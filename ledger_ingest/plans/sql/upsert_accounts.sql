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
FROM acct_master m FULL OUTER JOIN c ON m.account_id = c.account_id
