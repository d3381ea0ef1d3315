-- uses: edition_ports
WITH verdicts AS (
    SELECT edition_date,
           count(code) AS parsed_rows,
           count(DISTINCT code) FILTER (holders > 1) AS repeated_codes,
           count(*) FILTER (length(code) > 3 OR length(city) > 50) AS long_rows,
           parsed_rows > 0 AND repeated_codes = 0 AND long_rows = 0 AS accepted
    FROM (SELECT DISTINCT edition_date FROM port_label_editions)
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY edition_date, code) AS holders FROM edition_ports
    ) USING (edition_date)
    GROUP BY edition_date
)
SELECT v.*, live.edition_date AS live_edition, coalesce(live.parsed_rows, 0) AS live_rows
FROM verdicts v
ASOF LEFT JOIN (SELECT * FROM verdicts WHERE accepted) live ON v.edition_date >= live.edition_date
