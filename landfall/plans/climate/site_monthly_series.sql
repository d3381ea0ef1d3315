-- uses: history_rows
SELECT country, city, latitude, longitude, reading_month,
       round(sum(DISTINCT hundredths) / count(DISTINCT hundredths)) / 100 AS temp_c,
       count(DISTINCT hundredths) AS variants
FROM history_rows
WHERE COLUMNS(['country', 'city', 'north', 'east', 'reading_month', 'hundredths']) IS NOT NULL
GROUP BY ALL
