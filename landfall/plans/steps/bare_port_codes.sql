SELECT row_no, i94port, regexp_replace(i94port, '['' \t]', '', 'g') AS code FROM arrival_records
