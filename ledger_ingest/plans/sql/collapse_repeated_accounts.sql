WITH r AS (
  SELECT * FROM acct_feed
  WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND bsb IS NOT NULL AND account_number IS NOT NULL
    AND account_type IS NOT NULL AND open_date IS NOT NULL AND balance IS NOT NULL)
SELECT account_id,
       first(customer_id ORDER BY file_name, line_no) AS customer_id,
       first(bsb ORDER BY file_name, line_no) AS bsb,
       first(account_number ORDER BY file_name, line_no) AS account_number,
       first(account_type ORDER BY file_name, line_no) AS account_type,
       first(open_date ORDER BY file_name, line_no) AS open_date,
       first(balance ORDER BY file_name DESC, line_no DESC) AS balance,
       first(credit_limit ORDER BY file_name, line_no) AS credit_limit,
       count(*) AS n_rows
FROM r GROUP BY account_id
