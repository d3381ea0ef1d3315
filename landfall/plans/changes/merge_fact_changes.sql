-- The values of factid are open, but those of inserts lie above the number of old facts.
-- uses: build_fact, upsert_immigration, parse_port_codes, city_climate
WITH stored AS (
    SELECT row_number() OVER () AS factid, *
    FROM (SELECT DISTINCT cicid, city, code FROM build_fact WHERE cicid IS NOT NULL)
), wanted AS (
    SELECT DISTINCT cicid, city, code
    FROM upsert_immigration JOIN parse_port_codes ON i94port = code JOIN city_climate USING (city)
)
SELECT 'delete' AS change_type, * FROM stored ANTI JOIN wanted USING (cicid, city, code)
UNION ALL
SELECT 'insert', (SELECT count(*) FROM stored) + row_number() OVER (), *
FROM wanted ANTI JOIN stored USING (cicid, city, code)
