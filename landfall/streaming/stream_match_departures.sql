-- uses: feed_messages
WITH reports AS (
    SELECT * FROM feed_messages
    WHERE coalesce(change_kind, 'C') = 'C' AND departure_date IS NOT NULL
)
SELECT a.delivery_id AS arrival_id, r.delivery_id AS report_id, a.cicid_int AS cicid,
       r.departure_date
FROM feed_messages a
LEFT JOIN reports r ON a.cicid_int = r.cicid_int
                   AND r.sent_at BETWEEN a.sent_at AND a.sent_at + INTERVAL 720 HOURS
WHERE a.change_kind = 'N' AND a.cicid_int IS NOT NULL
