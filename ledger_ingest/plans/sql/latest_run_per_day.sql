WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY dag_id, run_date ORDER BY started_at DESC NULLS LAST, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY dag_id, run_date) AS runs
  FROM run_log)
SELECT dag_id, run_date, run_id, status, rows_ingested, runs FROM r WHERE rn = 1
