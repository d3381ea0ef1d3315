-- Which fact of a round gets which factid is open.
-- uses: arrival_rows, reading_rows, label_rows, reload_port_editions
WITH rounds (no, until) AS (
    VALUES (0, DATE '-infinity'), (1, DATE '2016-04-01'), (2, DATE '2016-07-01'),
           (3, DATE '2016-10-01'), (4, DATE '2017-01-01'), (5, DATE 'infinity')
), immigration AS (
    SELECT no, cicid_int AS cicid, port AS code, visa AS visatype
    FROM rounds JOIN arrival_rows ON coalesce(sent_at < until, true)
    WHERE cicid_int IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY no, cicid_int ORDER BY origin DESC, sent_at DESC, delivery_id DESC, row_no DESC
    ) = 1 AND by_air AND change_kind IS DISTINCT FROM 'D' AND length(visa) <= 10
), readings AS (
    SELECT DISTINCT no, dt, city, hundredths
    FROM rounds JOIN reading_rows ON coalesce(sent_at < until, true)
    WHERE us_february AND length(city) BETWEEN 1 AND 50
    WINDOW slot AS (PARTITION BY no, dt, city, latitude, longitude)
    QUALIFY count(delivery_id) OVER slot = 0
         OR row_number() OVER (slot ORDER BY sent_at DESC NULLS LAST, delivery_id DESC) = 1
), temperature AS (
    SELECT no, city, round(sum(hundredths) / count(*)) / 100 AS avg_temp
    FROM readings WHERE hundredths IS NOT NULL GROUP BY ALL
), airportcode AS (
    SELECT no, code, city
    FROM (
        SELECT no, max(edition_date) AS live
        FROM rounds LEFT JOIN reload_port_editions ON accepted AND edition_date < until GROUP BY no
    ) JOIN label_rows ON edition_date IS NOT DISTINCT FROM live
    WHERE NOT is_placeholder
    QUALIFY count(*) OVER (PARTITION BY no, code) = 1 AND length(code) <= 3
), facts AS (
    SELECT *, no - row_number() OVER (PARTITION BY cicid, city, code ORDER BY no) AS run
    FROM immigration JOIN airportcode USING (no, code) JOIN temperature USING (no, city)
)
SELECT row_number() OVER (ORDER BY min(no)) AS factid, cicid, city, code,
       min(no) AS added_round, nullif(max(no) + 1, 6) AS removed_round,
       arg_max(visatype, no) AS visatype, arg_max(avg_temp, no) AS avg_temp
FROM facts
GROUP BY cicid, city, code, run
