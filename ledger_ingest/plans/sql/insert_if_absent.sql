SELECT transaction_id,
       first(file_name ORDER BY file_name, line_no) AS file_name,
       first(line_no ORDER BY file_name, line_no) AS line_no
FROM txn_feed f
WHERE transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.transaction_id = f.transaction_id)
GROUP BY transaction_id
