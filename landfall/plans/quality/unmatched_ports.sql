-- uses: clean_arrivals, parse_port_codes, label_rows, build_fact
SELECT i94port,
       CASE WHEN i94port = '' THEN 'missing'
            WHEN i94port IN (SELECT code FROM parse_port_codes) THEN 'no_climate'
            WHEN i94port IN (SELECT code FROM label_rows WHERE edition_date IS NULL)
                THEN 'placeholder'
            ELSE 'unknown' END AS reason,
       count(*) AS arrivals,
       count(*) / (SELECT count(*) FROM clean_arrivals) AS share
FROM clean_arrivals
WHERE i94port NOT IN (SELECT code FROM build_fact)
GROUP BY i94port
