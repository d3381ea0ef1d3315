SELECT row_no, regexp_replace(occup, '[ \t]+', ' ', 'g') AS occup FROM arrival_records
