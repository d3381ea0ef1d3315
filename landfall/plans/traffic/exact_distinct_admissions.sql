-- The true counts that the admission sketches estimate.
-- uses: extract_rows
SELECT ['port_month', 'port', 'month', 'total'][grouping(port, arrival_month) + 1] AS grain,
       port AS i94port, arrival_month, count(*) AS records, count(DISTINCT admnum_int) AS admissions
FROM extract_rows
WHERE arrival_date IS NOT NULL AND admnum_int > 0
GROUP BY CUBE (port, arrival_month)
HAVING count(*) > 0
