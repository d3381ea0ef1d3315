-- uses: arrival_rows
SELECT cicid_int AS cicid, port AS i94port, visa AS visatype, delivery_id
FROM arrival_rows
WHERE cicid_int IS NOT NULL
QUALIFY row_number() OVER (
            PARTITION BY cicid_int ORDER BY origin DESC, sent_at DESC, delivery_id DESC, row_no DESC
        ) = 1
    AND by_air AND change_kind IS DISTINCT FROM 'D'
