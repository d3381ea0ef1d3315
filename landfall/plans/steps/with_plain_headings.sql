SELECT dt AS reading_date, averagetemperature AS temperature,
       averagetemperatureuncertainty AS uncertainty, city, country, latitude, longitude
FROM temperature_readings
