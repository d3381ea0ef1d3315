-- The arrival feed with its values read, copies included.
-- uses: arrival_rows
SELECT * FROM arrival_rows WHERE origin = 'feed'
