-- uses: extract_rows, parse_port_codes, state_names
SELECT *,
       arrivals / sum(arrivals) OVER (PARTITION BY port_state) AS outflow_share,
       arrivals / sum(arrivals) OVER (PARTITION BY destination_state) AS inflow_share
FROM (
    SELECT coalesce(p.statename, 'Unknown') AS port_state,
           coalesce(s.statename, 'Unknown') AS destination_state,
           count(*) AS arrivals, count(DISTINCT i94res_int) AS countries
    FROM extract_rows
    LEFT JOIN (SELECT code, min(statename) AS statename FROM parse_port_codes GROUP BY code) p
           ON code = port
    LEFT JOIN state_names s ON abbreviation = upper(trim(i94addr, ' '))
    WHERE by_air
    GROUP BY ALL
)
