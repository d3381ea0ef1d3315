-- uses: extract_rows
WITH shares AS (
    SELECT port, upper(trim(airline, ' ')) AS carrier, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY port) AS share
    FROM extract_rows
    WHERE by_air AND trim(airline, ' ') <> ''
    GROUP BY port, carrier
)
SELECT port AS i94port, sum(n)::BIGINT AS arrivals, count(*) AS carriers,
       first(carrier ORDER BY n DESC, carrier) AS top_carrier, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY port
