-- uses: extract_rows, parse_port_codes, city_climate
WITH traced AS (
    SELECT arrival_month, by_air,
           port IN (SELECT code FROM parse_port_codes) AS has_port,
           (SELECT count(*) FROM parse_port_codes JOIN city_climate USING (city) WHERE code = port)
               AS facts
    FROM extract_rows
)
SELECT arrival_month, count(*) AS raw_rows,
       count(*) FILTER (NOT by_air) AS not_air,
       count(*) FILTER (by_air AND NOT has_port) AS no_port,
       count(*) FILTER (by_air AND has_port AND facts = 0) AS no_climate,
       count(*) FILTER (by_air AND facts > 0) AS matched,
       sum(if(by_air, facts, 0))::BIGINT AS fact_rows
FROM traced
GROUP BY arrival_month
