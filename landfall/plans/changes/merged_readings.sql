-- The temperature history after its feed.
-- uses: reading_rows
SELECT *
FROM reading_rows
WINDOW slot AS (PARTITION BY dt, city, country, latitude, longitude)
QUALIFY count(delivery_id) OVER slot = 0
     OR row_number() OVER (slot ORDER BY sent_at DESC NULLS LAST, delivery_id DESC) = 1
