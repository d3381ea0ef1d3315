SELECT * FROM arrival_files WHERE NOT regexp_matches(csv_line, 'NULL|NaN')
