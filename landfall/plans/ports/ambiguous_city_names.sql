-- uses: history_rows, city_climate, parse_port_codes, build_fact
WITH sites AS (
    SELECT DISTINCT city, latitude, longitude, radians(north) AS lat, radians(east) AS lon
    FROM history_rows
    WHERE country = 'United States' AND north IS NOT NULL AND east IS NOT NULL
), spans AS (
    SELECT city,
           max(2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ^ 2
               + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2)))) AS km
    FROM sites a JOIN sites b USING (city)
    GROUP BY city
)
SELECT *
FROM (
    SELECT city,
           (SELECT count(*) FROM sites s WHERE s.city = c.city) AS positions,
           coalesce(km, 0) AS span_km,
           (SELECT count(DISTINCT statename) FROM parse_port_codes WHERE city = c.city) AS states,
           (SELECT count(*) FROM build_fact f WHERE f.city = c.city) AS facts
    FROM city_climate c LEFT JOIN spans USING (city)
)
WHERE span_km > 100 OR states > 1
