SELECT dt, city, country, latitude, longitude, count(*) AS n
FROM temperature_readings
GROUP BY ALL
HAVING count(*) > 1
