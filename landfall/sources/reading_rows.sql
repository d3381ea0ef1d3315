-- The temperature history and its feed in one relation, with their values read.
WITH stacked AS (
    SELECT 'history' AS origin, * FROM temperature_readings
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM temperature_feed
), numbers AS (
    SELECT *,
           regexp_extract(averagetemperature,
                          '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS digits,
           try_cast(regexp_extract(latitude, '^ *([0-9]+(\.[0-9]+)?)[NS] *$', 1) AS DOUBLE) AS lat,
           try_cast(regexp_extract(longitude, '^ *([0-9]+(\.[0-9]+)?)[EW] *$', 1) AS DOUBLE) AS lon
    FROM stacked
)
SELECT * EXCLUDE (digits, lat, lon),
       CASE WHEN abs(try_cast(digits AS DOUBLE)) < 1e6 THEN digits::DOUBLE END AS degrees,
       CASE WHEN degrees = 0 THEN 0
            WHEN degrees IS NOT NULL THEN (round(digits::DECIMAL(38, 28), 2) * 100)::BIGINT
       END AS hundredths,
       CASE WHEN regexp_full_match(dt, ' *(1[7-9]|2[01])[0-9]{2}-[0-9]{2}-[0-9]{2} *')
            THEN date_trunc('month', try_cast(trim(dt, ' ') AS DATE))::DATE END AS reading_month,
       CASE WHEN lat <= 90 THEN lat * if(contains(latitude, 'S'), -1, 1) END AS north,
       CASE WHEN lon <= 180 THEN lon * if(contains(longitude, 'W'), -1, 1) END AS east,
       coalesce(country = 'United States' AND regexp_matches(dt, '[0-9]{4}-02-[0-9]{2}'), false)
           AS us_february
FROM numbers
