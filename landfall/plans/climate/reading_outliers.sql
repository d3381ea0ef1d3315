-- uses: site_monthly_series
WITH centred AS (
    SELECT *, round(temp_c * 100) AS value, median(round(temp_c * 100)) OVER season AS middle
    FROM site_monthly_series
    WINDOW season AS (PARTITION BY country, city, latitude, longitude, month(reading_month))
    QUALIFY count(*) OVER season >= 5
), measured AS (
    SELECT *, median(abs(value - middle)) OVER season AS deviation
    FROM centred
    WINDOW season AS (PARTITION BY country, city, latitude, longitude, month(reading_month))
)
SELECT country, city, latitude, longitude, reading_month, temp_c, middle / 100 AS median_temp,
       deviation / 100 AS spread
FROM measured
WHERE abs(value - middle) > 500 AND abs(value - middle) > 6 * deviation
