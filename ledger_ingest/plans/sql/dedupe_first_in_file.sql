WITH m AS (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mk FROM txn_ledger),
c AS (
  SELECT f.* FROM txn_feed f, m
  WHERE f.transaction_date > m.mk AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND bsb IS NOT NULL
    AND account_number IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL)
SELECT transaction_id,
       first(file_name ORDER BY file_name, line_no) AS file_name,
       first(line_no ORDER BY file_name, line_no) AS line_no,
       count(*) AS n_rows
FROM c GROUP BY transaction_id
