SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS lines, sum(octet_length(encode(line)) + 2) AS bytes
FROM txn_landing GROUP BY file_name
