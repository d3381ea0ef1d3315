-- uses: parse_port_codes, city_climate, clean_arrivals
WITH candidates AS (
    SELECT city AS matched_city, avg_temp,
           nullif(regexp_replace(lower(city), '[^\pL0-9]', '', 'g'), '') AS plain,
           (SELECT count(*) FROM temperature_readings r
            WHERE r.city = c.city AND country = 'United States') AS readings
    FROM city_climate c
)
SELECT code, city, matched_city, avg_temp,
       (SELECT count(*) FROM clean_arrivals WHERE i94port = code) AS arrivals
FROM (SELECT DISTINCT code, city FROM parse_port_codes ANTI JOIN city_climate USING (city))
LEFT JOIN candidates ON plain = regexp_replace(lower(city), '[^\pL0-9]', '', 'g')
WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, city ORDER BY readings DESC, matched_city) = 1
