-- The rows of the three dimensions, each marked if it breaks a rule of its table.
-- uses: clean_arrivals, city_climate, parse_port_codes
SELECT 'immigration' AS table_name, *,
       (cicid IS NULL OR count(*) OVER (PARTITION BY cicid) > 1
           OR length(i94port) > 10 OR length(visatype) > 10) IS TRUE AS is_faulty
FROM clean_arrivals
UNION ALL BY NAME
SELECT 'temperature' AS table_name, *,
       (city IS NULL OR avg_temp IS NULL OR length(city) > 50) IS TRUE AS is_faulty
FROM city_climate
UNION ALL BY NAME
SELECT 'airportcode' AS table_name, *,
       (count(*) OVER (PARTITION BY code) > 1 OR length(code) > 3 OR length(city) > 50) IS TRUE
           AS is_faulty
FROM parse_port_codes
