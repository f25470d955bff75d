WITH f AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS n,
         string_agg(line, chr(10) ORDER BY line_no) AS body, list(line_no ORDER BY line_no) AS nos
  FROM txn_landing GROUP BY file_name),
p AS (
  SELECT a.file_name, b.file_name AS same_as,
         row_number() OVER (PARTITION BY a.file_name ORDER BY b.arrived_at, b.file_name) AS rn
  FROM f a JOIN f b ON a.n = b.n AND a.body = b.body AND a.nos = b.nos
   AND (b.arrived_at < a.arrived_at OR (b.arrived_at = a.arrived_at AND b.file_name < a.file_name)))
SELECT file_name, same_as FROM p WHERE rn = 1
