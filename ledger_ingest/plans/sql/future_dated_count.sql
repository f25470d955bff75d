SELECT count(*) FILTER (WHERE transaction_date > TIMESTAMP '2025-01-01 00:00:00') AS n FROM txn_feed
