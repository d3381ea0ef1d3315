-- The distance from every measuring position to every position, itself included.
-- uses: history_rows
WITH places AS (
    SELECT DISTINCT [latitude, longitude] AS place, radians(north) AS lat, radians(east) AS lon
    FROM history_rows
    WHERE north IS NOT NULL AND east IS NOT NULL
)
SELECT a.place, b.place AS other,
       round(2 * 6371000 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ^ 2
           + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))))::BIGINT AS distance_m
FROM places a, places b
