-- uses: fact_records
SELECT CASE grouping(statename, city, code)
           WHEN 0 THEN 'port' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS grain,
       statename, city, code,
       count(*) AS arrivals, count(DISTINCT visa) AS visa_types, avg(avg_temp) AS mean_temp
FROM (SELECT * REPLACE (coalesce(statename, 'Unknown') AS statename) FROM fact_records)
GROUP BY ROLLUP (statename, city, code)
