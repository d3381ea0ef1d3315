WITH groups AS (
    SELECT 'arrival_records' AS table_name, n
    FROM (SELECT * EXCLUDE (row_no), count(*) AS n FROM arrival_records GROUP BY ALL)
    UNION ALL SELECT 'arrival_feed', n
    FROM (SELECT *, count(*) AS n FROM arrival_feed GROUP BY ALL)
    UNION ALL SELECT 'temperature_readings', n
    FROM (SELECT *, count(*) AS n FROM temperature_readings GROUP BY ALL)
    UNION ALL SELECT 'temperature_feed', n
    FROM (SELECT *, count(*) AS n FROM temperature_feed GROUP BY ALL)
    UNION ALL SELECT 'port_labels', n
    FROM (SELECT *, count(*) AS n FROM port_labels GROUP BY ALL)
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       count(n) AS distinct_rows,
       row_count - distinct_rows AS surplus_rows,
       coalesce(max(n), 0) AS most_copies,
       surplus_rows = 0 AS passed
FROM (VALUES ('arrival_records'), ('arrival_feed'), ('temperature_readings'),
             ('temperature_feed'), ('port_labels')) names (table_name)
LEFT JOIN groups USING (table_name)
GROUP BY table_name
