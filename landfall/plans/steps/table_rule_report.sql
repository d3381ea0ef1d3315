-- uses: extract_rows, city_climate, parse_port_codes, build_fact
WITH immigration AS (
    SELECT count(cicid) - count(cicid_int) AS "cicid type",
           count(*) - count(cicid) AS "cicid not_null",
           count(*) FILTER (length(i94port) > 10) AS "i94port max_length",
           count(*) FILTER (length(visatype) > 10) AS "visatype max_length",
           (SELECT count(*) FROM (
               SELECT 1 FROM extract_rows WHERE by_air AND (cicid IS NULL OR cicid_int IS NOT NULL)
               GROUP BY cicid_int HAVING count(*) > 1)) AS "cicid primary_key"
    FROM extract_rows WHERE by_air
), temperature AS (
    SELECT 0 AS "min_temp type", 0 AS "avg_temp type", 0 AS "max_temp type",
           count(*) - count(COLUMNS('(.+)')) AS "\1 not_null",
           count(*) FILTER (length(city) > 50) AS "city max_length",
           0 AS "city primary_key"
    FROM city_climate
), airportcode AS (
    SELECT count(*) - count(code) AS "code not_null",
           count(*) FILTER (length(code) > 3) AS "code max_length",
           count(*) FILTER (length(city) > 50) AS "city max_length",
           count(*) FILTER (length(statename) > 50) AS "statename max_length",
           count(DISTINCT code) FILTER (holders > 1) AS "code primary_key"
    FROM (SELECT *, count(*) OVER (PARTITION BY code) AS holders FROM parse_port_codes)
), fact AS (
    SELECT 0 AS "factid type", 0 AS "cicid type", 0 AS "load_no type",
           count(*) - count(COLUMNS('(.+)')) AS "\1 not_null",
           count(*) FILTER (length(city) > 50) AS "city max_length",
           count(*) FILTER (length(code) > 3) AS "code max_length",
           0 AS "factid primary_key"
    FROM build_fact
), findings AS (
    SELECT 'immigration' AS table_name, * FROM (UNPIVOT immigration ON COLUMNS(*))
    UNION ALL SELECT 'temperature', * FROM (UNPIVOT temperature ON COLUMNS(*))
    UNION ALL SELECT 'airportcode', * FROM (UNPIVOT airportcode ON COLUMNS(*))
    UNION ALL SELECT 'fact', * FROM (UNPIVOT fact ON COLUMNS(*))
)
SELECT table_name, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS check_name,
       value AS observed, value = 0 AS passed
FROM findings
