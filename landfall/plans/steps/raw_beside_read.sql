-- uses: extract_rows
SELECT row_no, cicid, i94port, i94mode, visatype, cicid_int AS typed_cicid, by_air FROM extract_rows
