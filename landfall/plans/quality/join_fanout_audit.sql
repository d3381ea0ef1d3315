-- uses: edition_ports, city_climate, clean_arrivals
SELECT *, arrivals * greatest(climate_rows - 1, 0) AS surplus_facts
FROM (
    SELECT edition_date, code, count(*) AS port_rows, count(c.city) AS climate_rows,
           (SELECT count(*) FROM clean_arrivals WHERE i94port = code) AS arrivals
    FROM edition_ports p LEFT JOIN city_climate c ON p.city = c.city
    GROUP BY edition_date, code
    HAVING count(*) > 1
)
