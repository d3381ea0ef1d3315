SELECT row_no, (generate_subscripts(parts, 1) - 1)::INT AS part_no, unnest(parts) AS part
FROM (SELECT row_no, string_split(occup, ',') AS parts FROM arrival_records)
