-- Which fact gets which factid is open.
-- uses: fact_records, stage_sources, refresh_star
SELECT row_number() OVER (ORDER BY row_no) AS factid, cicid_int AS cicid, city, code,
       visa AS visatype, statename, min_temp, avg_temp, max_temp
FROM fact_records
WHERE (SELECT bool_and(status = 'written') FROM stage_sources)
  AND (SELECT bool_and(passed) FROM refresh_star)
