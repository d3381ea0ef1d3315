SELECT * FROM temperature_readings WHERE regexp_matches(dt, '[0-9]{4}-02-[0-9]{2}')
