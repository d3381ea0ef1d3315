SELECT dt, averagetemperature, city, country,
       coalesce(regexp_matches(averagetemperature, 'NULL|^$|^ *(?i:nan) *$'), false) AS is_missing
FROM temperature_readings
