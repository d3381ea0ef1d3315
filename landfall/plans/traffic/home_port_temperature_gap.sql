-- uses: fact_records, parse_country_codes, site_monthly_series
WITH travellers AS (
    SELECT i94res_int AS country_code, count(*) AS arrivals, avg(avg_temp) AS port_temp
    FROM fact_records
    WHERE i94res_int IS NOT NULL AND avg_temp IS NOT NULL
    GROUP BY ALL
), homes AS (
    SELECT lower(country) AS home, avg(site_temp) AS home_temp
    FROM (
        SELECT country, avg(temp_c) AS site_temp
        FROM site_monthly_series
        WHERE month(reading_month) = 2
        GROUP BY country, city, latitude, longitude
    )
    GROUP BY ALL
)
SELECT country_code, country_name, arrivals, port_temp, home_temp, port_temp - home_temp AS temp_gap
FROM travellers
LEFT JOIN parse_country_codes USING (country_code)
LEFT JOIN homes ON home = lower(country_name)
