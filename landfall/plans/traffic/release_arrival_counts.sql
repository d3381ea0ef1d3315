-- uses: extract_rows, link_traveller_records
WITH left0 AS (
    SELECT first_row_no AS traveller,
           coalesce((i94bir_int::HUGEINT - (i94bir_int % 10 + 10) % 10)::VARCHAR, '') AS age_from,
           coalesce(gender, '') AS gender,
           coalesce(i94cit_int::VARCHAR, '') AS citizenship,
           coalesce(strftime(arrival_date, '%Y-%m'), '') AS arrival_month,
           port AS i94port,
           0 AS hidden
    FROM extract_rows JOIN link_traveller_records USING (row_no)
    WHERE by_air
), left1 AS MATERIALIZED (
    SELECT * REPLACE (NULL AS age_from, 1 AS hidden) FROM left0
    QUALIFY count(DISTINCT traveller)
        OVER (PARTITION BY left0.age_from, gender, citizenship, arrival_month, i94port) < 5
), left2 AS MATERIALIZED (
    SELECT * REPLACE (NULL AS gender, 2 AS hidden) FROM left1
    QUALIFY count(DISTINCT traveller)
        OVER (PARTITION BY left1.gender, citizenship, arrival_month, i94port) < 5
), left3 AS MATERIALIZED (
    SELECT * REPLACE (NULL AS citizenship, 3 AS hidden) FROM left2
    QUALIFY count(DISTINCT traveller)
        OVER (PARTITION BY left2.citizenship, arrival_month, i94port) < 5
), left4 AS MATERIALIZED (
    SELECT * REPLACE (NULL AS arrival_month, 4 AS hidden) FROM left3
    QUALIFY count(DISTINCT traveller)
        OVER (PARTITION BY left3.arrival_month, i94port) < 5
), left5 AS MATERIALIZED (
    SELECT * REPLACE (NULL AS i94port, 5 AS hidden) FROM left4
    QUALIFY count(DISTINCT traveller)
        OVER (PARTITION BY left4.i94port) < 5
)
SELECT hidden, age_from, gender, citizenship, arrival_month, i94port,
       count(*) AS arrivals, count(DISTINCT traveller) AS travellers
FROM (FROM left0 UNION ALL FROM left1 UNION ALL FROM left2
      UNION ALL FROM left3 UNION ALL FROM left4 UNION ALL FROM left5)
GROUP BY ALL
HAVING travellers >= 5
