WITH m AS (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mk FROM txn_ledger),
s AS (
  SELECT f.*, CASE WHEN f.transaction_date IS NULL OR f.transaction_date <= m.mk THEN 'skipped'
                   WHEN transaction_id IS NULL OR account_id IS NULL OR bsb IS NULL OR account_number IS NULL
                        OR amount IS NULL OR transaction_type IS NULL THEN 'rejected'
                   ELSE 'candidate' END AS stage
  FROM txn_feed f, m),
c AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS rn
      FROM s WHERE stage = 'candidate'),
t AS (SELECT c.*, EXISTS (SELECT 1 FROM txn_ledger l WHERE l.transaction_id = c.transaction_id) AS known FROM c)
SELECT s.file_name,
       count(*) AS rows_read,
       count(*) FILTER (WHERE stage = 'skipped') AS skipped,
       count(*) FILTER (WHERE stage = 'rejected') AS rejected,
       coalesce(max(x.batch_conflicts), 0) AS batch_conflicts,
       coalesce(max(x.target_conflicts), 0) AS target_conflicts,
       coalesce(max(x.inserted), 0) AS inserted
FROM s LEFT JOIN (
  SELECT file_name,
         count(*) FILTER (WHERE rn > 1) AS batch_conflicts,
         count(*) FILTER (WHERE rn = 1 AND known) AS target_conflicts,
         count(*) FILTER (WHERE rn = 1 AND NOT known) AS inserted
  FROM t GROUP BY file_name) x ON x.file_name = s.file_name
GROUP BY s.file_name
