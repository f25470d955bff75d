SELECT dag_id, CAST(date_trunc('month', run_date) AS DATE) AS month, status, count(*) AS runs,
       coalesce(sum(rows_ingested), 0) AS rows_ingested, count(*) FILTER (WHERE completed_at IS NULL) AS open_runs
FROM run_log GROUP BY dag_id, 2, status
