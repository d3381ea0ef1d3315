-- uses: build_fact
SELECT 'fact' AS table_name, 'unique_cicid' AS check_name, count(*) AS observed,
       count(*) = 0 AS passed
FROM (SELECT 1 FROM build_fact GROUP BY cicid HAVING count(*) > 1)
