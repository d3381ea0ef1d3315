WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN list_transform(
                    regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                    lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''))
           END AS fields
    FROM arrival_files
), headers AS (
    SELECT file_name,
           csv_line AS header,
           list_transform(fields, lambda f:
               translate(f, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS names
    FROM split
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
), body AS (
    SELECT line_id,
           file_name,
           names,
           CASE WHEN len(fields) = len(names) THEN fields END AS texts
    FROM split JOIN headers USING (file_name)
    WHERE csv_line NOT IN ('', header)
), numbered AS (
    SELECT *,
           list_transform(texts, lambda t:
               try_cast(regexp_extract(t, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT)
           ) AS numbers
    FROM body
)
SELECT line_id,
       file_name,
       if(texts IS NULL, 'malformed', 'ok') AS status,
       numbers[list_position(names, 'cicid')] AS cicid,
       numbers[list_position(names, 'i94mode')] AS i94mode,
       CASE WHEN numbers[list_position(names, 'arrdate')] BETWEEN -94962 AND 87658
            THEN DATE '1960-01-01' + numbers[list_position(names, 'arrdate')]::INT
       END AS arrival_date,
       texts[list_position(names, 'i94port')] AS i94port,
       texts[list_position(names, 'visatype')] AS visatype,
       texts[list_position(names, 'occup')] AS occup
FROM numbered
