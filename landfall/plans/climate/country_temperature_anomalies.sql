-- uses: site_monthly_series
WITH anomalies AS (
    SELECT *,
           temp_c - avg(temp_c) OVER (
               PARTITION BY country, city, latitude, longitude, month(reading_month)) AS deviation,
           trim(latitude, ' NS')::DOUBLE AS degrees,
           if(degrees = 90, 0, cos(radians(degrees))) AS weight
    FROM site_monthly_series
)
SELECT country, year(reading_month)::INT AS reading_year,
       count(DISTINCT (city, latitude, longitude)) AS sites, count(*) AS site_months,
       sum(weight * deviation) / nullif(sum(weight), 0) AS anomaly
FROM anomalies
GROUP BY ALL
