-- uses: position_distances
WITH RECURSIVE links AS (
    SELECT place, other FROM position_distances WHERE distance_m <= 100000
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.place, l.other FROM reachable r JOIN links l ON r.other = l.place
)
SELECT place[1] AS latitude, place[2] AS longitude, min(other)[1] AS region_latitude,
       min(other)[2] AS region_longitude, count(*) AS positions
FROM reachable
GROUP BY place
