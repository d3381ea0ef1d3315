-- uses: feed_messages
SELECT cicid_int AS cicid, delivery_id, coalesce(change_kind = 'D', false) AS withdrawn,
       if(withdrawn, NULL, port) AS i94port, if(withdrawn, NULL, visa) AS visatype,
       if(withdrawn, NULL, m.departure_date) AS departure_date,
       count(*) OVER (PARTITION BY cicid_int) AS messages
FROM feed_messages m
WHERE cicid_int IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cicid_int ORDER BY sent_at DESC, delivery_id DESC) = 1
