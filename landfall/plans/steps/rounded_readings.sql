-- uses: history_rows
SELECT dt, averagetemperature, city, country, hundredths / 100 AS temp_c FROM history_rows
