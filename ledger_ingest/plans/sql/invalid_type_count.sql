SELECT count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('DEBIT', 'CREDIT')) AS n
FROM txn_feed
