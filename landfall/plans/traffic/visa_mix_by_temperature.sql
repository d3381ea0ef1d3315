-- uses: fact_records
SELECT *,
       arrivals / sum(arrivals) OVER (PARTITION BY band_from) AS band_share,
       band_share / (sum(arrivals) OVER (PARTITION BY visatype) / sum(arrivals) OVER ()) AS lift
FROM (
    SELECT (floor(avg_temp / 5) * 5)::INT AS band_from, visa AS visatype, count(*) AS arrivals
    FROM fact_records
    WHERE avg_temp IS NOT NULL
    GROUP BY ALL
)
