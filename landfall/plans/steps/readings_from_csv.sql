SELECT nullif(COLUMNS('^(.+)$'), '') AS "\1" FROM temperature_readings
