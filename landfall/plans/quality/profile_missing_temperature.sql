-- uses: history_rows
WITH cells AS (
    SELECT us_february, column_name, value
    FROM history_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        dt, averagetemperature, averagetemperatureuncertainty, city, country, latitude, longitude))
)
SELECT row_set, names.column_name,
       count(us_february) AS row_count,
       count(*) FILTER (regexp_matches(value, 'NULL|^$|^ *(?i:nan) *$')) AS missing_count,
       count(us_february) - count(value) AS null_count
FROM (VALUES ('all'), ('us_february')) sets (row_set)
CROSS JOIN (SELECT column_name FROM (DESCRIBE temperature_readings)) names
LEFT JOIN cells ON cells.column_name = names.column_name AND (row_set = 'all' OR us_february)
GROUP BY ALL
