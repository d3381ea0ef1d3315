-- uses: clean_arrivals, announced_arrivals
SELECT * FROM clean_arrivals UNION ALL SELECT * FROM announced_arrivals
