-- uses: extract_rows, port_history
SELECT port AS i94port, valid_from, city, statename, count(*) AS arrivals
FROM extract_rows
LEFT JOIN port_history ON code = port AND valid_from <= arrival_date
                      AND arrival_date < coalesce(valid_to, DATE '9999-12-31')
WHERE by_air
GROUP BY ALL
