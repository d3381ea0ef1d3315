-- uses: history_rows
SELECT country, city, month_no, count(hundredths) AS readings,
       min(hundredths) / 100 AS min_temp,
       round(sum(hundredths) / count(hundredths)) / 100 AS avg_temp,
       max(hundredths) / 100 AS max_temp
FROM (
    SELECT DISTINCT dt, nullif(country, '') AS country, nullif(city, '') AS city, hundredths,
           try_cast(regexp_extract(dt, '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}', 1) AS INT) AS month_no
    FROM history_rows
)
WHERE month_no IS NOT NULL
GROUP BY ALL
