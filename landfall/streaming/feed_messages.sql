-- The messages of the arrival feed, each once.
-- uses: feed_rows
SELECT DISTINCT * FROM feed_rows
