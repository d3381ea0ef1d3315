-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
-- uses: parse_port_codes, city_climate
WITH pairs AS (
    SELECT p.city AS port_city, c.city AS climate_city,
           lower(trim(p.city, ' ')) AS a, lower(trim(c.city, ' ')) AS b
    FROM (SELECT DISTINCT city FROM parse_port_codes ANTI JOIN city_climate USING (city)) p,
         city_climate c
    WHERE a <> '' AND b <> '' AND abs(length(a) - length(b)) <= 3
), alphabets AS (
    SELECT *,
           array_to_string(list_distinct(regexp_extract_all(a || b, '(?s).')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda i: chr(i::INT)), '') AS bytes
    FROM pairs
), compared AS (
    SELECT *, levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS edits
    FROM alphabets
)
SELECT port_city,
       (row_number() OVER (PARTITION BY port_city ORDER BY edits, climate_city))::INT AS choice_no,
       climate_city, edits
FROM compared
WHERE edits <= 3
QUALIFY choice_no <= 3
