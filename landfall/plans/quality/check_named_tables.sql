WITH holders (request_no, n) AS (
    SELECT 1, count(*) FROM arrival_records GROUP BY cicid
    UNION ALL SELECT 2, count(*) FROM arrival_feed GROUP BY delivery_id
    UNION ALL SELECT 3, count(*) FROM temperature_readings
    GROUP BY dt, city, country, latitude, longitude
)
SELECT request_no, table_name,
       CASE WHEN count(n) = 0 THEN 'empty' WHEN max(n) > 1 THEN 'repeated_key' ELSE 'passed' END
           AS status,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       count(*) FILTER (n > 1) AS repeated_keys
FROM (VALUES (1, 'arrival_records'), (2, 'arrival_feed'), (3, 'temperature_readings'),
             (4, 'no_rows')) requests (request_no, table_name)
LEFT JOIN holders USING (request_no)
GROUP BY ALL
UNION ALL SELECT 5, 'absent', 'no_table', NULL, NULL
UNION ALL SELECT 6, 'arrival_records', 'no_database', NULL, NULL
