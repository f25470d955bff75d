WITH p AS (
  SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS c1,
         count(*) FILTER (WHERE account_id IS NULL) AS c2,
         count(*) FILTER (WHERE transaction_date IS NULL) AS c3,
         count(*) FILTER (WHERE amount IS NULL) AS c4,
         count(*) FILTER (WHERE transaction_type IS NULL) AS c5,
         count(*) - count(DISTINCT transaction_id)
           - CASE WHEN count(*) FILTER (WHERE transaction_id IS NULL) > 0 THEN 1 ELSE 0 END AS c6,
         count(*) FILTER (WHERE amount < 0) AS c7,
         count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('DEBIT', 'CREDIT')) AS c8,
         count(*) FILTER (WHERE transaction_date > TIMESTAMP '2025-01-01 00:00:00') AS c9
  FROM txn_feed),
r AS (
  SELECT 1 AS ordinal, 'null' AS "check", 'transaction_id' AS column_name, c1 AS n,
         'NULL values in transaction_id: ' || c1 || ' rows' AS message FROM p
  UNION ALL SELECT 2, 'null', 'account_id', c2, 'NULL values in account_id: ' || c2 || ' rows' FROM p
  UNION ALL SELECT 3, 'null', 'transaction_date', c3, 'NULL values in transaction_date: ' || c3 || ' rows' FROM p
  UNION ALL SELECT 4, 'null', 'amount', c4, 'NULL values in amount: ' || c4 || ' rows' FROM p
  UNION ALL SELECT 5, 'null', 'transaction_type', c5, 'NULL values in transaction_type: ' || c5 || ' rows' FROM p
  UNION ALL SELECT 6, 'duplicate', 'transaction_id', c6, 'Duplicate transaction_ids: ' || c6 FROM p
  UNION ALL SELECT 7, 'negative', 'amount', c7, 'Negative amounts: ' || c7 || ' rows' FROM p
  UNION ALL SELECT 8, 'invalid', 'transaction_type', c8, 'Invalid transaction_type values: ' || c8 || ' rows' FROM p
  UNION ALL SELECT 9, 'future', 'transaction_date', c9, 'Future-dated transactions: ' || c9 || ' rows' FROM p)
SELECT * FROM r WHERE n > 0
