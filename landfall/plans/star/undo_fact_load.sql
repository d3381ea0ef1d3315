-- Which fact of a load gets which factid is open.
-- uses: append_fact
WITH again AS (
    SELECT * FROM append_fact f
    WHERE load_no = 2 AND NOT EXISTS (SELECT 1 FROM append_fact WHERE load_no = 1 AND cicid = f.cicid)
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY city, code) = 1
)
SELECT * FROM append_fact WHERE load_no = 1
UNION ALL
SELECT (SELECT count(*) FROM append_fact) + row_number() OVER (), cicid, city, code, 3 FROM again
