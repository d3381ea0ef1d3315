-- Which fact of a load gets which factid is open.
-- uses: build_fact, announced_arrivals, parse_port_codes, city_climate
SELECT row_number() OVER (ORDER BY load_no) AS factid, *
FROM (
    SELECT cicid, city, code, 1 AS load_no FROM build_fact
    UNION ALL
    SELECT cicid, city, code, 2
    FROM announced_arrivals JOIN parse_port_codes ON i94port = code JOIN city_climate USING (city)
)
