-- uses: dimension_rows
SELECT * EXCLUDE (is_faulty)
FROM dimension_rows
WHERE table_name NOT IN (SELECT table_name FROM dimension_rows WHERE is_faulty)
