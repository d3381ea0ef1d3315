-- uses: fact_records
SELECT city, count(*) AS arrivals, count(DISTINCT code) AS ports,
       count(*) / sum(count(*)) OVER () AS share, min_temp, avg_temp, max_temp,
       rank() OVER (ORDER BY count(*) DESC) AS traffic_rank
FROM fact_records
GROUP BY city, min_temp, avg_temp, max_temp
