-- uses: arrival_rows
SELECT basis, key_text, count(*) AS row_count, count(*) FILTER (origin = 'extract') AS extract_rows
FROM (
    SELECT origin, 'raw' AS basis, coalesce(cicid, '') AS key_text FROM arrival_rows
    UNION ALL
    SELECT origin, 'typed', coalesce(cicid_int::VARCHAR, '') FROM arrival_rows
)
GROUP BY basis, key_text
HAVING count(*) > 1
