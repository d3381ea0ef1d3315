-- uses: build_fact
SELECT row_number() OVER (ORDER BY cicid NULLS FIRST, city, code) AS factid, cicid, city, code
FROM build_fact
