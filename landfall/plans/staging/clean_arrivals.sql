-- uses: extract_rows
SELECT cicid_int AS cicid, port AS i94port, visa AS visatype FROM extract_rows WHERE by_air
