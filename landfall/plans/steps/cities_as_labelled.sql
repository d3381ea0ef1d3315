SELECT dt, city,
       array_to_string(
           list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' '
       ) AS as_labelled
FROM temperature_readings
