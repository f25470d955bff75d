WITH c AS (
  SELECT 1 AS ordinal, 'txn_feed' AS table_name, 'channel' AS column_name,
         count(*) FILTER (WHERE channel IS NULL OR channel NOT IN ('EFTPOS', 'ATM', 'ONLINE', 'BPAY')) AS n,
         'Invalid channel values: ' || n || ' rows' AS message FROM txn_feed
  UNION ALL SELECT 2, 'txn_feed', 'status',
         count(*) FILTER (WHERE status IS NULL OR status NOT IN ('SETTLED', 'PENDING', 'DECLINED')) AS n,
         'Invalid status values: ' || n || ' rows' FROM txn_feed
  UNION ALL SELECT 3, 'txn_feed', 'amount', count(*) FILTER (WHERE amount < 0.50) AS n,
         'Amounts below 0.50: ' || n || ' rows' FROM txn_feed
  UNION ALL SELECT 4, 'acct_feed', 'account_type',
         count(*) FILTER (WHERE account_type IS NULL OR account_type NOT IN ('SAVINGS', 'TRANSACTION', 'OFFSET')) AS n,
         'Invalid account_type values: ' || n || ' rows' FROM acct_feed
  UNION ALL SELECT 5, 'acct_feed', 'credit_limit',
         count(*) FILTER (WHERE credit_limit IS NOT NULL AND account_type IS DISTINCT FROM 'TRANSACTION') AS n,
         'Unexpected credit_limit values: ' || n || ' rows' FROM acct_feed
  UNION ALL SELECT 6, 'acct_feed', 'account_id', count(*) - count(DISTINCT account_id) - coalesce(max(CASE WHEN account_id IS NULL THEN 1 END), 0) AS n,
         'Duplicate account_ids: ' || n FROM acct_feed)
SELECT * FROM c WHERE n > 0
