-- uses: state_names
SELECT row_no, i94addr, statename
FROM arrival_records LEFT JOIN state_names ON abbreviation = i94addr
