SELECT dt, averagetemperature, city, country FROM temperature_readings
