-- uses: feed_messages
SELECT delivery_id, change_kind, cicid_int AS cicid, port AS i94port, visa AS visatype
FROM feed_messages
WHERE by_air AND change_kind IS DISTINCT FROM 'D'
