SELECT unnest(string_split(csv_line, chr(10))) AS csv_line FROM arrival_files
