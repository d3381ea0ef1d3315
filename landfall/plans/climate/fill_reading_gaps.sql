-- uses: site_monthly_series
WITH series AS (
    SELECT [country, city, latitude, longitude] AS site, reading_month, temp_c,
           avg(temp_c) OVER (PARTITION BY site, month(reading_month)) AS normal
    FROM site_monthly_series
), months AS (
    SELECT site,
           unnest(generate_series(min(reading_month), max(reading_month), INTERVAL 1 MONTH))::DATE
               AS wanted
    FROM series
    GROUP BY site
), normals AS (
    SELECT site, month(reading_month) AS month_no, avg(temp_c) AS normal FROM series GROUP BY ALL
)
SELECT m.site[1] AS country, m.site[2] AS city, m.site[3] AS latitude, m.site[4] AS longitude,
       wanted AS reading_month,
       date_diff('month', a.reading_month, wanted)::INT AS months_back,
       date_diff('month', wanted, b.reading_month)::INT AS months_ahead,
       n.normal + ((a.temp_c - a.normal) * months_ahead + (b.temp_c - b.normal) * months_back)
           / (months_back + months_ahead) AS filled_temp
FROM months m
ASOF JOIN series a ON m.site = a.site AND wanted >= a.reading_month
ASOF JOIN series b ON m.site = b.site AND wanted <= b.reading_month
LEFT JOIN normals n ON m.site = n.site AND month_no = month(wanted)
WHERE a.reading_month <> wanted
