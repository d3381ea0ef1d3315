-- Which fact gets which factid is open.
-- uses: fact_records
SELECT row_number() OVER (ORDER BY row_no) AS factid, cicid_int AS cicid, city, code
FROM fact_records
