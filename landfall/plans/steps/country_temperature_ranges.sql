-- uses: history_rows
SELECT country, count(hundredths) AS readings, min(hundredths) / 100 AS min_temp,
       round(sum(hundredths) / count(hundredths)) / 100 AS avg_temp,
       max(hundredths) / 100 AS max_temp
FROM history_rows
GROUP BY country
