-- uses: label_rows, parse_port_codes, clean_arrivals
WITH RECURSIVE links AS (
    SELECT code, min(regexp_extract(label_line, 'Collapsed \(([^)]*)\)', 1)) AS successor
    FROM label_rows
    WHERE edition_date IS NULL AND label_line LIKE '%Collapsed (%)%'
    GROUP BY code
), walks AS (
    SELECT code, successor AS final_code, 1 AS hops FROM links
    UNION ALL
    SELECT w.code, l.successor, hops + 1
    FROM walks w JOIN links l ON w.final_code = l.code
    WHERE hops <= (SELECT count(*) FROM links)
)
SELECT code, final_code, hops,
       CASE WHEN final_code IS NULL THEN 'cycle'
            WHEN final_code IN (SELECT code FROM parse_port_codes) THEN 'resolved'
            ELSE 'dangling' END AS status,
       (SELECT count(*) FROM clean_arrivals WHERE i94port = code) AS arrivals
FROM links
LEFT JOIN (SELECT * FROM walks WHERE final_code NOT IN (SELECT code FROM links)) USING (code)
