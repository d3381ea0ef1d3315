-- uses: arrival_rows
WITH events AS (
    SELECT cicid_int AS cicid, sent_at, port, visa, i94mode_int, departure_date,
           CASE WHEN change_kind IS DISTINCT FROM 'D'
                THEN [port, visa, i94mode_int::VARCHAR, departure_date::VARCHAR] END AS state
    FROM arrival_rows
    WHERE cicid_int IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cicid_int, sent_at ORDER BY delivery_id DESC, row_no DESC) = 1
), changes AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cicid ORDER BY sent_at NULLS FIRST)
)
SELECT cicid, (count(state) OVER in_order)::INT AS version_no, port AS i94port, visa AS visatype,
       i94mode_int AS i94mode, departure_date, sent_at AS valid_from,
       lead(sent_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY cicid ORDER BY sent_at NULLS FIRST)
QUALIFY state IS NOT NULL
