-- uses: extract_rows, parse_port_codes, merged_readings
WITH temperatures AS (
    SELECT city, reading_month,
           round(sum(DISTINCT hundredths) / count(DISTINCT hundredths)) / 100 AS temp_c
    FROM merged_readings
    WHERE country = 'United States' AND reading_month IS NOT NULL AND hundredths IS NOT NULL
    GROUP BY ALL
), arrivals AS (
    SELECT DISTINCT row_no, city, arrival_date
    FROM extract_rows JOIN parse_port_codes ON port = code
    WHERE by_air AND city IS NOT NULL
)
SELECT a.*, reading_month, temp_c
FROM arrivals a ASOF LEFT JOIN temperatures t ON a.city = t.city AND arrival_date >= reading_month
