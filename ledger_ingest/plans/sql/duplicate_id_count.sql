SELECT count(*) - count(DISTINCT transaction_id)
       - CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END AS n
FROM txn_feed
