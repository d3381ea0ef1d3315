-- uses: city_climate, distinct_city_readings
SELECT city,
       (SELECT count(temp_c) FROM distinct_city_readings r WHERE r.city IS NOT DISTINCT FROM c.city)
           AS readings,
       min_temp, avg_temp, max_temp
FROM city_climate c
