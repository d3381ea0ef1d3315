-- uses: site_monthly_series
SELECT country, city, latitude, longitude, count(*) AS complete_years, min(year_no) AS first_year,
       max(year_no) AS last_year, avg(annual) AS mean_temp,
       10 * regr_slope(annual, year_no) AS trend_per_decade
FROM (
    SELECT country, city, latitude, longitude, year(reading_month)::INT AS year_no,
           avg(temp_c) AS annual
    FROM site_monthly_series
    GROUP BY ALL
    HAVING count(*) = 12
)
GROUP BY ALL
HAVING count(*) >= 3
