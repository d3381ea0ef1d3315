-- uses: build_fact, feed_rows, edition_ports
WITH raw AS (
    SELECT cicid, cicid_int, city, i94port AS code
    FROM feed_rows
    LEFT JOIN (SELECT DISTINCT code, city FROM edition_ports WHERE city IS NOT NULL) p
        ON i94port = p.code
), offered (batch_no, cicid, cicid_int, city, code) AS (
    SELECT 1, cicid::VARCHAR, cicid, city, code FROM build_fact
    UNION ALL SELECT 2, * FROM raw
    UNION ALL SELECT 3, * FROM raw
    WHERE cicid_int IS NOT NULL AND length(city) <= 50 AND length(code) <= 3
), batches AS (
    SELECT b.batch_no,
           count(o.batch_no) AS n,
           [count(cicid) - count(cicid_int), n - count(cicid), n - count(city), n - count(code),
            count(*) FILTER (length(city) > 50), count(*) FILTER (length(code) > 3), 0] AS counts
    FROM (VALUES (1), (2), (3)) b (batch_no) LEFT JOIN offered o ON o.batch_no = b.batch_no
    GROUP BY b.batch_no
), verdicts AS (
    SELECT *, list_sum(counts) = 0 AS accepted,
           sum(if(list_sum(counts) = 0, n, 0)) OVER (ORDER BY batch_no)::BIGINT AS table_rows
    FROM batches
)
SELECT batch_no,
       unnest(['type', 'not_null', 'not_null', 'not_null', 'max_length', 'max_length',
               'primary_key']) AS check_name,
       unnest(['cicid', 'cicid', 'city', 'code', 'city', 'code', 'factid']) AS column_name,
       unnest(counts) AS observed, accepted, table_rows
FROM verdicts
