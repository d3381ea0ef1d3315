-- uses: extract_rows
SELECT row_no, cicid_int AS cicid, i94port, i94mode_int AS i94mode, visatype FROM extract_rows
