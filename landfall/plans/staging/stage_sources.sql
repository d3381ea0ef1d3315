-- uses: clean_arrivals, city_climate, parse_port_codes
WITH verdict AS (
    SELECT (SELECT count(*) = count(DISTINCT coalesce(cicid, '')) FROM arrival_records)
       AND (SELECT count(*) = count(DISTINCT (cicid, i94port, visatype)) FROM clean_arrivals) AS ok
), datasets (dataset, otherwise, size) AS (
    SELECT 'immigration', 'failed', count(*) FROM clean_arrivals
    UNION ALL SELECT 'temperature', 'skipped', count(*) FROM city_climate
    UNION ALL SELECT 'codes', 'skipped', count(*) FROM parse_port_codes
)
SELECT dataset, if(ok, 'written', otherwise) AS status, if(ok, size, NULL) AS staged_rows
FROM datasets, verdict
