WITH logged AS (
  SELECT run_date AS day, count(*) AS runs,
         count(*) FILTER (status IN ('SUCCESS', 'SUCCESS_WITH_WARNINGS')) AS finished,
         coalesce(sum(rows_ingested), 0) AS logged
  FROM run_log GROUP BY run_date
), loaded AS (
  SELECT CAST(loaded_at AS DATE) AS day, count(*) AS loaded FROM txn_ledger GROUP BY 1
), known AS (
  SELECT day FROM logged UNION SELECT day FROM loaded
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM known
)
SELECT day, coalesce(runs, 0) AS runs, coalesce(finished, 0) AS finished, coalesce(finished, 0) = 0 AS missed,
       CAST(coalesce(logged, 0) AS BIGINT) AS logged, coalesce(loaded, 0) AS loaded,
       CAST(coalesce(loaded, 0) - coalesce(logged, 0) AS BIGINT) AS gap
FROM days LEFT JOIN logged USING (day) LEFT JOIN loaded USING (day)
