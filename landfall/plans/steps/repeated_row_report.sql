-- uses: clean_arrivals, history_rows
SELECT 'immigration' AS table_name, 'distinct_rows' AS check_name, count(*) AS observed,
       count(*) = 0 AS passed
FROM (SELECT 1 FROM clean_arrivals GROUP BY cicid, i94port, visatype HAVING count(*) > 1)
UNION ALL
SELECT 'temperature', 'distinct_rows', count(*), count(*) = 0
FROM (
    SELECT 1 FROM history_rows WHERE us_february
    GROUP BY dt, nullif(city, ''), hundredths HAVING count(*) > 1
)
