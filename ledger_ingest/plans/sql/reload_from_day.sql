WITH stay AS (SELECT * FROM txn_ledger WHERE loaded_at < TIMESTAMP '2024-12-15 00:00:00'),
m AS (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mk FROM stay),
c AS (
  SELECT f.*, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS rn
  FROM txn_feed f, m
  WHERE f.transaction_date > m.mk AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND bsb IS NOT NULL
    AND account_number IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL)
SELECT * FROM stay
UNION ALL
SELECT transaction_id, account_id, bsb, account_number, transaction_date, amount, transaction_type,
       merchant_name, merchant_category, merchant_state, description, balance_after, channel, status,
       TIMESTAMP '2025-01-01 00:00:00'
FROM c
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM stay s WHERE s.transaction_id = c.transaction_id)
