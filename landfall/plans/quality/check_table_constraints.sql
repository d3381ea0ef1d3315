-- uses: arrival_rows, reading_rows, label_rows
WITH immigration AS (
    SELECT cicid_int AS cicid, port, visa FROM arrival_rows WHERE by_air
), temperature AS (
    SELECT nullif(city, '') AS city, max(hundredths) AS any_reading
    FROM reading_rows WHERE us_february GROUP BY 1
), airportcode AS (
    SELECT * FROM label_rows
    WHERE NOT is_placeholder AND edition_date = (SELECT max(edition_date) FROM port_label_editions)
), findings (table_name, column_name, check_name, observed) AS (
    SELECT 'immigration', 'cicid', 'not_null', count(*) FROM immigration WHERE cicid IS NULL
    UNION ALL SELECT 'immigration', 'i94port', 'max_length', count(*)
    FROM immigration WHERE length(port) > 10
    UNION ALL SELECT 'immigration', 'visatype', 'max_length', count(*)
    FROM immigration WHERE length(visa) > 10
    UNION ALL SELECT 'immigration', 'cicid', 'primary_key', count(*)
    FROM (SELECT 1 FROM immigration GROUP BY cicid HAVING count(*) > 1)
    UNION ALL SELECT 'temperature', 'city', 'not_null', count(*) FROM temperature WHERE city IS NULL
    UNION ALL
    SELECT 'temperature', unnest(['min_temp', 'avg_temp', 'max_temp']), 'not_null', count(*)
    FROM temperature WHERE any_reading IS NULL
    UNION ALL SELECT 'temperature', 'city', 'max_length', count(*)
    FROM temperature WHERE length(city) > 50
    UNION ALL SELECT 'temperature', 'city', 'primary_key', 0
    UNION ALL SELECT 'airportcode', 'code', 'not_null', count(*) FROM airportcode WHERE code IS NULL
    UNION ALL SELECT 'airportcode', 'code', 'max_length', count(*)
    FROM airportcode WHERE length(code) > 3
    UNION ALL SELECT 'airportcode', 'city', 'max_length', count(*)
    FROM airportcode WHERE length(city) > 50
    UNION ALL SELECT 'airportcode', 'statename', 'max_length', count(*)
    FROM airportcode WHERE length(statename) > 50
    UNION ALL SELECT 'airportcode', 'code', 'primary_key', count(*)
    FROM (SELECT 1 FROM airportcode GROUP BY code HAVING count(*) > 1)
)
SELECT *, observed = 0 AS passed FROM findings
