WITH r AS (SELECT * FROM txn_feed WHERE transaction_id IS NOT NULL),
v AS (
  SELECT transaction_id, count(*) AS distinct_versions FROM (
    SELECT DISTINCT transaction_id, account_id, bsb, account_number, transaction_date, amount, transaction_type,
           merchant_name, merchant_category, merchant_state, description, balance_after, channel, status
    FROM r) GROUP BY transaction_id),
f AS (
  SELECT transaction_id, count(*) AS n_rows,
         first(file_name ORDER BY file_name, line_no) AS first_file,
         first(line_no ORDER BY file_name, line_no) AS first_line
  FROM r GROUP BY transaction_id HAVING count(*) > 1)
SELECT f.transaction_id, n_rows, first_file, first_line, distinct_versions, distinct_versions > 1 AS conflicting
FROM f JOIN v USING (transaction_id)
