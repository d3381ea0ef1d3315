-- uses: dimension_rows, build_fact
WITH sizes AS (
    SELECT table_name, count(is_faulty) AS size, count(*) FILTER (is_faulty) AS faulty
    FROM (VALUES ('immigration'), ('temperature'), ('airportcode')) names (table_name)
    LEFT JOIN dimension_rows USING (table_name)
    GROUP BY table_name
), staged AS (
    SELECT table_name, 'not_empty' AS check_name, size AS observed, size > 0 AS passed FROM sizes
    UNION ALL SELECT table_name, 'constraints', faulty, faulty = 0 FROM sizes
), loaded AS (
    SELECT 'fact', 'not_empty', count(*), count(*) > 0 FROM build_fact
    UNION ALL SELECT 'fact', 'unique_cicid', count(*), count(*) = 0
    FROM (SELECT 1 FROM build_fact GROUP BY cicid HAVING count(*) > 1)
)
SELECT * FROM staged
UNION ALL
SELECT * FROM loaded WHERE (SELECT bool_and(passed) FROM staged)
