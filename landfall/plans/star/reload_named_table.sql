-- uses: dimension_rows, feed_rows
WITH feed AS (
    SELECT cicid IS NOT NULL AND cicid_int IS NULL AS is_mistyped,
           cicid IS NULL OR count(*) OVER (PARTITION BY cicid_int) > 1
               OR length(port) > 10 OR length(visa) > 10 AS is_faulty
    FROM feed_rows
), offered (dataset, is_mistyped, is_faulty) AS (
    SELECT table_name, false, is_faulty FROM dimension_rows UNION ALL SELECT 'feed', * FROM feed
), loads AS (
    SELECT load_no, table_name, count(is_faulty) AS offered_rows,
           if(load_no = 5, NULL, count(*) FILTER (is_mistyped)) AS mistyped_rows,
           if(load_no = 5, NULL, count(*) FILTER (is_faulty AND NOT is_mistyped)) AS broken_rows
    FROM (VALUES (1, 'immigration', 'immigration'), (2, 'temperature', 'temperature'),
                 (3, 'immigration', 'feed'), (4, 'airportcode', 'airportcode'),
                 (5, 'temperature', 'airportcode'), (6, 'immigration', 'immigration')
    ) offers (load_no, table_name, dataset)
    LEFT JOIN offered USING (dataset)
    GROUP BY load_no, table_name
)
SELECT load_no, table_name,
       CASE WHEN load_no = 5 THEN 'bad_columns'
            WHEN mistyped_rows + broken_rows > 0 THEN 'bad_rows' ELSE 'loaded' END AS status,
       offered_rows, mistyped_rows, broken_rows,
       coalesce(arg_max(offered_rows, load_no) FILTER (mistyped_rows + broken_rows = 0)
                OVER (PARTITION BY table_name ORDER BY load_no), 0) AS table_rows
FROM loads
