WITH m AS (SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01 00:00:00') AS mk FROM txn_ledger),
s AS (
  SELECT f.*, CASE WHEN f.transaction_date IS NULL OR f.transaction_date <= m.mk THEN 'skipped'
                   WHEN transaction_id IS NULL OR account_id IS NULL OR bsb IS NULL OR account_number IS NULL
                        OR amount IS NULL OR transaction_type IS NULL THEN 'rejected'
                   ELSE 'candidate' END AS stage
  FROM txn_feed f, m),
c AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) AS rn
      FROM s WHERE stage = 'candidate'),
firsts AS (SELECT * FROM c WHERE rn = 1),
ins AS (SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM txn_ledger l WHERE l.transaction_id = f.transaction_id))
SELECT (SELECT count(*) FROM s) AS rows_read,
       (SELECT count(*) FROM s WHERE stage = 'skipped') AS skipped,
       (SELECT count(*) FROM s WHERE stage = 'rejected') AS rejected,
       (SELECT count(*) FROM c WHERE rn > 1) AS batch_conflicts,
       (SELECT count(*) FROM firsts) - (SELECT count(*) FROM ins) AS target_conflicts,
       (SELECT count(*) FROM ins) AS inserted,
       greatest((SELECT mk FROM m), coalesce((SELECT max(transaction_date) FROM ins), (SELECT mk FROM m))) AS new_mark
