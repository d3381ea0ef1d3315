-- uses: clean_arrivals
SELECT 'loaded' AS stage, count(*) AS row_count FROM clean_arrivals UNION ALL SELECT 'reset', 0
