-- uses: history_rows
SELECT DISTINCT dt, nullif(city, '') AS city, hundredths / 100 AS temp_c
FROM history_rows
WHERE us_february
