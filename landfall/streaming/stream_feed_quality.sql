-- uses: feed_rows
SELECT sent_at::DATE AS sent_date, count(DISTINCT delivery_id) AS messages,
       count(*) - messages AS copies,
       count(DISTINCT delivery_id) FILTER (cicid_int IS NULL) AS bad_keys,
       count(DISTINCT delivery_id) FILTER (length(port) > 10 OR length(visa) > 10) AS too_long,
       bad_keys = 0 AND too_long = 0 AS passed
FROM feed_rows
GROUP BY sent_date
