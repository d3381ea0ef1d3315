-- Every fact with the whole record, port and climate that it comes from.
-- uses: extract_rows, parse_port_codes, city_climate
SELECT *
FROM extract_rows JOIN parse_port_codes ON port = code JOIN city_climate USING (city)
WHERE by_air
