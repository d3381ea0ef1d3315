-- uses: clean_arrivals, city_climate, parse_port_codes, append_fact
SELECT stage, table_name, check_name, observed,
       if(check_name = 'not_empty', observed > 0, observed = 0) AS passed
FROM (VALUES ('refreshed', 1), ('appended', 2)) stages (stage, loads), LATERAL (
    SELECT 'immigration', 'not_empty', count(*) FROM clean_arrivals
    UNION ALL SELECT 'temperature', 'not_empty', count(*) FROM city_climate
    UNION ALL SELECT 'airportcode', 'not_empty', count(*) FROM parse_port_codes
    UNION ALL SELECT 'fact', 'not_empty', count(*) FROM append_fact WHERE load_no <= loads
    UNION ALL SELECT 'fact', 'unique_cicid', count(*)
    FROM (SELECT 1 FROM append_fact WHERE load_no <= loads GROUP BY cicid HAVING count(*) > 1)
) checks (table_name, check_name, observed)
