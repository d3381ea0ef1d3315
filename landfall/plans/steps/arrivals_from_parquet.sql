-- uses: clean_arrivals
SELECT * FROM clean_arrivals
