WITH m AS (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mk FROM txn_ledger),
late AS (
  SELECT f.*, list_filter([CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                           CASE WHEN account_id IS NULL THEN 'account_id' END,
                           CASE WHEN bsb IS NULL THEN 'bsb' END,
                           CASE WHEN account_number IS NULL THEN 'account_number' END,
                           CASE WHEN amount IS NULL THEN 'amount' END,
                           CASE WHEN transaction_type IS NULL THEN 'transaction_type' END],
                          lambda x: x IS NOT NULL) AS missing
  FROM txn_feed f, m WHERE f.transaction_date > m.mk),
good AS (SELECT transaction_id AS id, count(*) AS n FROM late WHERE len(missing) = 0 GROUP BY transaction_id),
counts AS (
  SELECT (SELECT count(*) FROM txn_feed) AS rows_read,
         (SELECT count(*) FROM txn_feed) - (SELECT count(*) FROM late) AS skipped,
         (SELECT count(*) FROM late WHERE len(missing) > 0) AS rejected,
         (SELECT coalesce(sum(n - 1), 0)::BIGINT FROM good) AS batch_conflicts,
         (SELECT count(*) FROM good WHERE id IN (SELECT transaction_id FROM txn_ledger)) AS target_conflicts,
         (SELECT count(*) FROM good WHERE id NOT IN (SELECT transaction_id FROM txn_ledger)) AS inserted)
SELECT 'quarantined' AS outcome, 1 AS n, file_name, line_no, transaction_id, account_id, bsb, account_number,
       transaction_date, amount, transaction_type, merchant_name, merchant_category, merchant_state, description,
       balance_after, channel, status, missing, TIMESTAMP '2025-01-01 00:00:00' AS as_of
FROM late WHERE len(missing) > 0
UNION ALL BY NAME
SELECT outcome, n FROM (UNPIVOT counts ON rows_read, skipped, rejected, batch_conflicts, target_conflicts, inserted INTO NAME outcome VALUE n)
