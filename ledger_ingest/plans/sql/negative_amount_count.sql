SELECT count(*) FILTER (WHERE amount < 0) AS n FROM txn_feed
