-- uses: extract_rows
SELECT upper(trim(coalesce(i94addr, ''), ' ')) AS destination, stay_date, count(*) AS visitors,
       count(*) FILTER (departure_date IS NULL) AS presumed
FROM extract_rows
JOIN (SELECT DATE '2016-01-01' + i::INT AS stay_date FROM range(366) days (i))
  ON arrival_date <= stay_date
 AND stay_date < coalesce(departure_date, admitted_until, DATE '9999-12-31')
GROUP BY ALL
