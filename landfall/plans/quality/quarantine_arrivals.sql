-- uses: arrival_rows
WITH candidates AS (
    SELECT origin, coalesce(row_no, delivery_id) AS origin_id, cicid, cicid_int,
           CASE WHEN cicid_int IS NULL THEN 'bad_key'
                WHEN i94mode_int IS NULL THEN 'bad_mode'
                WHEN length(port) > 10 OR length(visa) > 10 THEN 'too_long' END AS fault
    FROM arrival_rows
    WHERE origin = 'extract' OR change_kind = 'N'
)
SELECT origin, origin_id, cicid AS raw_cicid, coalesce(fault, 'repeated_key') AS reason
FROM candidates
QUALIFY fault IS NOT NULL
     OR row_number() OVER (PARTITION BY cicid_int, fault ORDER BY origin, origin_id) > 1
