-- uses: feed_rows
SELECT cicid_int AS cicid, port AS i94port, visa AS visatype
FROM feed_rows
WHERE change_kind = 'N' AND by_air AND cicid_int IS NOT NULL
