-- uses: merged_readings, city_climate
WITH refreshed AS (
    SELECT city,
           min(hundredths) / 100 AS min_temp,
           round(sum(hundredths) / count(hundredths)) / 100 AS avg_temp,
           max(hundredths) / 100 AS max_temp
    FROM (
        SELECT DISTINCT dt, nullif(city, '') AS city, hundredths
        FROM merged_readings WHERE us_february
    )
    GROUP BY city
)
SELECT r.*,
       CASE WHEN was_there IS NULL THEN 'new'
            WHEN [r.min_temp, r.avg_temp, r.max_temp]
                IS NOT DISTINCT FROM [c.min_temp, c.avg_temp, c.max_temp] THEN 'same'
            ELSE 'changed' END AS change_type
FROM refreshed r
LEFT JOIN (SELECT *, true AS was_there FROM city_climate) c ON r.city IS NOT DISTINCT FROM c.city
