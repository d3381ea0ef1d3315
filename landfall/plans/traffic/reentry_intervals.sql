-- uses: extract_rows
SELECT row_no, insnum, arrival_date,
       row_number() OVER in_order AS entry_no,
       lag(port) OVER in_order AS previous_port,
       (arrival_date - lag(departure_date) OVER in_order)::INT AS days_abroad,
       count(*) OVER (PARTITION BY insnum ORDER BY arrival_date
                      RANGE BETWEEN INTERVAL 179 DAYS PRECEDING AND CURRENT ROW) AS entries_180d
FROM extract_rows
WHERE regexp_full_match(insnum, 'Q[0-9]+') AND arrival_date IS NOT NULL
WINDOW in_order AS (PARTITION BY insnum ORDER BY arrival_date, row_no)
QUALIFY entry_no > 1
