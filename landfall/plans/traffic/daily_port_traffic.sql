-- uses: extract_rows
WITH counts AS (
    SELECT port AS i94port, arrival_date, count(*) AS n
    FROM extract_rows
    WHERE by_air AND year(arrival_date) = 2016
    GROUP BY ALL
)
SELECT i94port, arrival_date, coalesce(n, 0) AS arrivals,
       avg(coalesce(n, 0)) OVER (by_day ROWS 6 PRECEDING) AS mean_7d,
       (sum(coalesce(n, 0)) OVER by_day)::BIGINT AS year_to_date
FROM (SELECT DISTINCT i94port FROM counts)
CROSS JOIN (SELECT DATE '2016-01-01' + i::INT AS arrival_date FROM range(366) days (i))
LEFT JOIN counts USING (i94port, arrival_date)
WINDOW by_day AS (PARTITION BY i94port ORDER BY arrival_date)
