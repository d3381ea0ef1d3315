-- uses: extract_rows
SELECT upper(trim(airline, ' ')) AS carrier, fltno_int AS flight_no, port AS i94port,
       count(*) AS arrivals, (sum(count(*)) OVER ())::BIGINT AS total
FROM extract_rows
WHERE by_air AND trim(airline, ' ') <> '' AND fltno_int IS NOT NULL
GROUP BY carrier, fltno_int, port
QUALIFY arrivals * 1000 >= total
