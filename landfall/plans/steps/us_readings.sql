SELECT * FROM temperature_readings WHERE country = 'United States'
