WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM arrival_records
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (regexp_matches(value, 'NULL|^$|^ *(?i:nan) *$')), 0)::BIGINT
           AS missing_count,
       coalesce(sum(n) FILTER (try_cast(
           regexp_extract(value, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT) IS NOT NULL), 0
       )::BIGINT AS integer_count,
       count(value) AS distinct_count,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE arrival_records) WHERE column_name <> 'row_no')
LEFT JOIN counts USING (column_name)
GROUP BY column_name
