WITH m AS (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mk FROM txn_ledger),
c AS (
  SELECT f.*, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS rn
  FROM txn_feed f, m
  WHERE f.transaction_date > m.mk AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND bsb IS NOT NULL
    AND account_number IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL)
SELECT transaction_id, transaction_date,
       CAST(floor(epoch(transaction_date - TIMESTAMP '2025-01-01 00:00:00') / 86400) AS INTEGER) AS days_ahead
FROM c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.transaction_id = c.transaction_id)
  AND transaction_date > TIMESTAMP '2025-01-01 00:00:00'
