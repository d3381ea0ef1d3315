-- uses: extract_rows
WITH RECURSIVE numbers AS (
    SELECT row_no,
           CASE WHEN admnum_int > 0 THEN admnum_int::VARCHAR END AS admission,
           CASE WHEN regexp_full_match(insnum, 'Q[0-9]+') THEN insnum END AS file,
           coalesce(admission, file, 'row ' || row_no) AS start
    FROM extract_rows
), steps (here, there) AS (
    SELECT admission, file FROM numbers UNION SELECT file, admission FROM numbers
), reachable (start, here) AS (
    SELECT start, start FROM numbers
    UNION
    SELECT start, there FROM reachable JOIN steps USING (here)
)
SELECT row_no, min(row_no) OVER same AS first_row_no, count(*) OVER same AS records
FROM numbers JOIN (SELECT start, min(here) AS traveller FROM reachable GROUP BY start) USING (start)
WINDOW same AS (PARTITION BY traveller)
