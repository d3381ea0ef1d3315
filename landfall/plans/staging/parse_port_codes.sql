-- uses: label_rows
SELECT code, city, statename FROM label_rows WHERE edition_date IS NULL AND NOT is_placeholder
