-- uses: append_fact, clean_arrivals, city_climate, parse_port_codes
WITH orphans (check_name, load_no) AS (
    SELECT 'known_cicid', load_no FROM append_fact ANTI JOIN clean_arrivals USING (cicid)
    UNION ALL SELECT 'known_city', load_no FROM append_fact ANTI JOIN city_climate USING (city)
    UNION ALL SELECT 'known_code', load_no FROM append_fact ANTI JOIN parse_port_codes USING (code)
)
SELECT stage, 'fact' AS table_name, checks.check_name, count(load_no) AS observed,
       count(load_no) = 0 AS passed
FROM (VALUES ('refreshed', 1), ('appended', 2)) stages (stage, loads)
CROSS JOIN (VALUES ('known_cicid'), ('known_city'), ('known_code')) checks (check_name)
LEFT JOIN orphans ON orphans.check_name = checks.check_name AND load_no <= loads
GROUP BY stage, checks.check_name
