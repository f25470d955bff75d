WITH p AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE transaction_id IS NULL) AS c1,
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
l AS (
  SELECT total, list_filter([
    CASE WHEN c1 > 0 THEN 'NULL values in transaction_id: ' || c1 || ' rows' END,
    CASE WHEN c2 > 0 THEN 'NULL values in account_id: ' || c2 || ' rows' END,
    CASE WHEN c3 > 0 THEN 'NULL values in transaction_date: ' || c3 || ' rows' END,
    CASE WHEN c4 > 0 THEN 'NULL values in amount: ' || c4 || ' rows' END,
    CASE WHEN c5 > 0 THEN 'NULL values in transaction_type: ' || c5 || ' rows' END,
    CASE WHEN c6 > 0 THEN 'Duplicate transaction_ids: ' || c6 END,
    CASE WHEN c7 > 0 THEN 'Negative amounts: ' || c7 || ' rows' END,
    CASE WHEN c8 > 0 THEN 'Invalid transaction_type values: ' || c8 || ' rows' END,
    CASE WHEN c9 > 0 THEN 'Future-dated transactions: ' || c9 || ' rows' END], lambda x: x IS NOT NULL) AS lines
  FROM p)
SELECT total AS total_rows, CAST(len(lines) AS INTEGER) AS issue_count,
       CASE WHEN len(lines) > 0 THEN array_to_string(lines, chr(10)) END AS issues
FROM l
