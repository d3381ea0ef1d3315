-- uses: read_arrival_files, clean_arrivals, parse_port_codes, city_climate
WITH judged AS (
    SELECT *,
           CASE WHEN status = 'malformed' THEN 'malformed'
                WHEN i94mode IS DISTINCT FROM 1 THEN 'not_air'
                WHEN cicid IS NULL OR length(i94port) > 10 OR length(visatype) > 10 THEN 'rejected'
           END AS fault
    FROM read_arrival_files
), fates AS (
    SELECT file_name,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN cicid IN (SELECT cicid FROM clean_arrivals)
                  OR row_number() OVER (PARTITION BY fault, cicid ORDER BY file_name, line_id) > 1
                THEN 'repeated' ELSE 'loaded' END AS fate,
           (SELECT count(*) FROM parse_port_codes JOIN city_climate USING (city)
            WHERE code = coalesce(i94port, '')) AS matches
    FROM judged
)
SELECT file_name,
       count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'not_air') AS not_air,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'loaded') AS loaded,
       coalesce(sum(matches) FILTER (fate = 'loaded'), 0)::BIGINT AS facts
FROM (SELECT DISTINCT file_name FROM arrival_files) LEFT JOIN fates USING (file_name)
GROUP BY file_name
