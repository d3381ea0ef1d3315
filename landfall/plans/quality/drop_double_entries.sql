-- uses: extract_rows
SELECT min(row_no) AS row_no, first(cicid_int ORDER BY row_no) AS cicid, count(*) AS entries
FROM extract_rows r
GROUP BY admnum_int, arrival_date, upper(trim(port, ' ')),
         if(admnum_int > 0 AND arrival_date IS NOT NULL AND trim(port, ' ') <> '', NULL, r.row_no)
