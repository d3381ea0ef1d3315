SELECT count(if(regexp_matches(COLUMNS('^(.+)$'), 'NULL|^$|^ *(?i:nan) *$'), 1, NULL)) AS "\1"
FROM (SELECT * EXCLUDE (row_no) FROM arrival_records)
