SELECT file_name, line_no, transaction_id, transaction_date FROM txn_feed
WHERE transaction_date > (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') FROM txn_ledger)
