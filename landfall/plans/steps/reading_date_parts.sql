SELECT city, dt, parts[1] AS year_text, parts[2] AS month_text, parts[3] AS day_text
FROM (SELECT *, string_split(dt, '-') AS parts FROM temperature_readings)
