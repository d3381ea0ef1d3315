-- uses: extract_rows, feed_rows
WITH stored AS (
    SELECT cicid_int, arrival_month, sent_at
    FROM extract_rows
    WHERE by_air AND cicid_int IS NOT NULL
), added AS (
    SELECT cicid_int, arrival_month, sent_at
    FROM feed_rows ANTI JOIN stored USING (cicid_int)
    WHERE by_air AND change_kind = 'N' AND cicid_int IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cicid_int ORDER BY sent_at, delivery_id) = 1
)
SELECT arrival_month, count(*) - count(sent_at) AS rows_before, count(sent_at) AS rows_added,
       count(*) AS rows_after, count(DISTINCT date_trunc('quarter', sent_at)) AS batches
FROM (SELECT * FROM stored UNION ALL SELECT * FROM added)
GROUP BY arrival_month
