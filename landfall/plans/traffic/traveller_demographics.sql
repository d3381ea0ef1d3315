-- uses: extract_rows
WITH travellers AS (
    SELECT CASE i94visa_int WHEN 1 THEN 'business' WHEN 2 THEN 'pleasure' WHEN 3 THEN 'study'
                ELSE 'unknown' END AS why,
           CASE WHEN upper(trim(gender, ' ')) IN ('F', 'M', 'X') THEN upper(trim(gender, ' '))
                ELSE 'unknown' END AS who,
           CASE WHEN i94bir_int BETWEEN 0 AND 17 THEN '0-17'
                WHEN i94bir_int BETWEEN 18 AND 29 THEN '18-29'
                WHEN i94bir_int BETWEEN 30 AND 44 THEN '30-44'
                WHEN i94bir_int BETWEEN 45 AND 64 THEN '45-64'
                WHEN i94bir_int BETWEEN 65 AND 120 THEN '65-120'
                ELSE 'unknown' END AS band,
           admnum_int
    FROM extract_rows
    WHERE by_air
)
SELECT coalesce(why, 'all') AS purpose, coalesce(who, 'all') AS gender,
       coalesce(band, 'all') AS age_band, count(*) AS arrivals,
       count(DISTINCT admnum_int) FILTER (admnum_int > 0) AS admissions
FROM travellers
GROUP BY CUBE (why, who, band)
HAVING count(*) > 0
