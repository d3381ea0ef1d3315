SELECT 'arrival_records' AS table_name, count(*) AS row_count FROM arrival_records
UNION ALL SELECT 'arrival_feed', count(*) FROM arrival_feed
UNION ALL SELECT 'arrival_files', count(*) FROM arrival_files
UNION ALL SELECT 'temperature_readings', count(*) FROM temperature_readings
UNION ALL SELECT 'temperature_feed', count(*) FROM temperature_feed
UNION ALL SELECT 'port_labels', count(*) FROM port_labels
UNION ALL SELECT 'port_label_editions', count(*) FROM port_label_editions
UNION ALL SELECT 'country_labels', count(*) FROM country_labels
