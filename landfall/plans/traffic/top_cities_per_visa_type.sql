-- uses: fact_records
SELECT visa AS visatype,
       (row_number() OVER (PARTITION BY visa ORDER BY count(*) DESC, city))::INT AS place,
       city, count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY visa) AS share,
       avg_temp
FROM fact_records
GROUP BY visa, city, avg_temp
QUALIFY place <= 5
