-- The arrival extract with its values read.
-- uses: arrival_rows
SELECT * FROM arrival_rows WHERE origin = 'extract'
