-- uses: extract_rows
WITH counts AS (
    SELECT column_name, date_trunc('month', arrival_date) AS month, coalesce(raw, '') AS value,
           count(*) AS n
    FROM extract_rows
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (i94port, visatype, i94res, i94addr, airline))
    WHERE arrival_date IS NOT NULL
    GROUP BY ALL
), current AS (
    SELECT column_name, month, value, n / sum(n) OVER (PARTITION BY column_name, month) AS share
    FROM counts
), earlier AS (
    SELECT column_name, month + INTERVAL 1 MONTH AS month, value, share AS old_share FROM current
)
SELECT column_name, strftime(month, '%Y-%m') AS arrival_month,
       sum(abs(coalesce(share, 0) - coalesce(old_share, 0))) / 2 AS drift,
       count(*) FILTER (old_share IS NULL) AS new_values,
       count(*) FILTER (share IS NULL) AS lost_values
FROM current FULL JOIN earlier USING (column_name, month, value)
GROUP BY column_name, month
HAVING count(share) > 0 AND count(old_share) > 0
