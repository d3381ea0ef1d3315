-- uses: extract_rows
WITH groups AS (
    SELECT port, visa, count(*) AS records,
           list(departure_date - arrival_date ORDER BY departure_date - arrival_date)
               FILTER (departure_date >= arrival_date) AS lengths
    FROM extract_rows
    WHERE by_air
    GROUP BY ALL
)
SELECT port AS i94port, visa AS visatype, records, coalesce(len(lengths), 0) AS stays,
       list_avg(lengths) AS mean_days,
       lengths[(stays + 1) // 2]::INT AS median_days,
       lengths[(9 * stays + 9) // 10]::INT AS p90_days,
       lengths[stays]::INT AS max_days
FROM groups
