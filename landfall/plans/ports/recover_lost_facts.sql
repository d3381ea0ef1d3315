-- uses: extract_rows, parse_port_codes, city_climate, repair_port_cities, resolve_collapsed_ports
WITH cities AS (
    SELECT code, city, false AS city_respelt FROM parse_port_codes JOIN city_climate USING (city)
    UNION
    SELECT code, matched_city, true FROM repair_port_cities WHERE matched_city IS NOT NULL
), routes AS (
    SELECT code AS tidy, false AS port_followed, * FROM cities
    UNION
    SELECT r.code, true, c.* FROM resolve_collapsed_ports r JOIN cities c ON c.code = r.final_code
)
SELECT cicid_int AS cicid, city, code, port AS i94port, tidy <> port AS code_tidied,
       port_followed, city_respelt
FROM extract_rows JOIN routes ON tidy = upper(trim(port, ' '))
WHERE by_air AND port NOT IN (SELECT code FROM cities WHERE NOT city_respelt)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY port_followed, city_respelt, city) = 1
