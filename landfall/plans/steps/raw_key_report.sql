SELECT 'arrival_records' AS table_name, 'unique_raw_cicid' AS check_name, count(*) AS observed,
       count(*) = 0 AS passed
FROM (SELECT 1 FROM arrival_records GROUP BY coalesce(cicid, '') HAVING count(*) > 1)
UNION ALL
SELECT 'arrival_feed', 'unique_raw_cicid', count(*), count(*) = 0
FROM (SELECT 1 FROM arrival_feed GROUP BY coalesce(cicid, '') HAVING count(*) > 1)
