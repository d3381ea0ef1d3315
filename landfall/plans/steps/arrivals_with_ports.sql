-- uses: clean_arrivals, parse_port_codes
SELECT cicid, visatype, code, city, statename
FROM clean_arrivals JOIN parse_port_codes ON i94port = code
