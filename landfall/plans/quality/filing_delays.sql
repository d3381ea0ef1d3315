-- uses: extract_rows
WITH months AS (
    SELECT arrival_month, count(*) AS records,
           avg((filed_date <= last_day(arrival_date))::INT) AS share_by_month_end,
           list_sort(list((filed_date - arrival_date)::INT)) AS delays
    FROM extract_rows
    WHERE filed_date >= arrival_date
    GROUP BY arrival_month
)
SELECT * EXCLUDE (delays),
       delays[(50 * records + 99) // 100] AS median_days,
       delays[(90 * records + 99) // 100] AS p90_days,
       delays[(99 * records + 99) // 100] AS p99_days,
       delays[records] AS max_days
FROM months
