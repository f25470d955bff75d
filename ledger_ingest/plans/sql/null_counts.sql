SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS n FROM txn_feed
UNION ALL SELECT 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM txn_feed
UNION ALL SELECT 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM txn_feed
UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM txn_feed
UNION ALL SELECT 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM txn_feed
