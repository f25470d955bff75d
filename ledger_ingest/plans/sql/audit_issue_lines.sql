SELECT run_id, CAST(generate_subscripts(string_split(quality_issues, chr(10)), 1) AS INTEGER) AS line_no,
       unnest(string_split(quality_issues, chr(10))) AS issue
FROM run_log WHERE quality_issues IS NOT NULL
