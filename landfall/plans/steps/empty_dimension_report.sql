-- uses: refresh_star
SELECT * FROM refresh_star WHERE check_name = 'not_empty' AND table_name <> 'fact'
