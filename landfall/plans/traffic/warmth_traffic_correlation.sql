-- uses: fact_records
WITH counts AS (
    SELECT arrival_month, city, avg_temp AS x, count(*) AS n
    FROM fact_records
    WHERE arrival_date IS NOT NULL AND avg_temp IS NOT NULL
    GROUP BY ALL
), points AS (
    SELECT arrival_month, x, n, ln(1 + coalesce(n, 0)) AS y
    FROM (SELECT DISTINCT arrival_month FROM counts)
    CROSS JOIN (SELECT DISTINCT city, x FROM counts)
    LEFT JOIN counts USING (arrival_month, city, x)
)
SELECT arrival_month, count(*) AS cities, sum(n)::BIGINT AS arrivals,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_slope(y, x) END AS slope
FROM points
GROUP BY arrival_month
