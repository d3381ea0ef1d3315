-- uses: edition_ports
WITH entries AS (
    SELECT edition_date, code, [city, statename] AS place
    FROM edition_ports
    WHERE code <> ''
    QUALIFY row_number() OVER (
        PARTITION BY edition_date, code ORDER BY city NULLS LAST, statename NULLS LAST) = 1
), changes AS (
    SELECT code, edition_date, place
    FROM (SELECT DISTINCT code FROM entries)
    CROSS JOIN (SELECT DISTINCT edition_date FROM port_label_editions)
    LEFT JOIN entries USING (code, edition_date)
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY code ORDER BY edition_date)
)
SELECT code, edition_date AS valid_from,
       lead(edition_date) OVER (PARTITION BY code ORDER BY edition_date) AS valid_to,
       place[1] AS city, place[2] AS statename
FROM changes
QUALIFY place IS NOT NULL
