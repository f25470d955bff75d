SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mark FROM txn_ledger
