WITH m AS (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mk FROM txn_ledger),
r AS (
  SELECT f.* FROM txn_feed f, m
  WHERE f.transaction_date <= m.mk
    AND (f.transaction_id IS NULL OR NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.transaction_id = f.transaction_id)))
SELECT CAST(transaction_date AS DATE) AS txn_day, count(*) AS rows, count(DISTINCT transaction_id) AS distinct_ids,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total
FROM r GROUP BY 1
