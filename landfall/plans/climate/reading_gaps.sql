-- uses: site_monthly_series
SELECT country, city, latitude, longitude,
       (reading_month + INTERVAL 1 MONTH)::DATE AS gap_start,
       (lead(reading_month) OVER in_order - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', gap_start, gap_end) + 1)::INT AS gap_months
FROM site_monthly_series
WINDOW in_order AS (PARTITION BY country, city, latitude, longitude ORDER BY reading_month)
QUALIFY gap_months > 0
