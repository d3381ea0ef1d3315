-- uses: extract_rows
WITH verdicts AS (
    SELECT row_no, port,
           departure_date < arrival_date AS departure,
           filed_date < arrival_date AS filing,
           admitted_until < arrival_date AS admission,
           CASE WHEN i94yr_int IS NOT NULL AND i94mon_int IS NOT NULL
                THEN i94yr_int <> year(arrival_date) OR i94mon_int <> month(arrival_date)
           END AS period,
           abs(i94yr_int::HUGEINT - biryear_int - i94bir_int) > 1 AS age,
           coalesce(matflag = 'M', false) <> (departure_date IS NOT NULL) AS match_flag
    FROM extract_rows
)
SELECT port AS i94port, check_name, count(violated) AS tested,
       count(*) FILTER (violated) AS violations, min(row_no) FILTER (violated) AS first_row_no
FROM verdicts UNPIVOT INCLUDE NULLS (
    violated FOR check_name IN (departure, filing, admission, period, age, match_flag))
GROUP BY ALL
