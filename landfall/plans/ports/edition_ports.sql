-- The parsed rows of every edition of the port list.
-- uses: label_rows
SELECT edition_date, code, city, statename
FROM label_rows
WHERE edition_date IS NOT NULL AND NOT is_placeholder
