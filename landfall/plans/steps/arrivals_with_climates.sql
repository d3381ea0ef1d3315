-- uses: arrivals_with_ports, city_climate
SELECT * FROM arrivals_with_ports JOIN city_climate USING (city)
