-- uses: history_rows, reading_outliers
SELECT city,
       min(hundredths) / 100 AS min_temp,
       round(sum(hundredths) / count(hundredths)) / 100 AS avg_temp,
       max(hundredths) / 100 AS max_temp
FROM (
    SELECT DISTINCT dt, nullif(city, '') AS city, hundredths
    FROM history_rows
    ANTI JOIN reading_outliers USING (country, city, latitude, longitude, reading_month)
    WHERE us_february
)
GROUP BY city
