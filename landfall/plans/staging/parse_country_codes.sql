SELECT country_code, min(name) AS country_name, count(DISTINCT name) AS names
FROM (
    SELECT try_cast(regexp_extract(label_line, '^ *([+-]?[0-9]+)(\.[0-9]*)? *=', 1) AS BIGINT)
               AS country_code,
           trim(label_line[strpos(label_line, '=') + 1:], ' ''') AS name
    FROM country_labels
)
WHERE country_code IS NOT NULL AND name <> ''
GROUP BY country_code
