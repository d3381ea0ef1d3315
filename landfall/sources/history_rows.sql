-- The temperature history with its values read.
-- uses: reading_rows
SELECT * FROM reading_rows WHERE origin = 'history'
