-- uses: position_distances
SELECT place[1] AS latitude, place[2] AS longitude,
       (row_number() OVER (PARTITION BY place ORDER BY distance_m, other))::INT AS neighbour_no,
       other[1] AS near_latitude, other[2] AS near_longitude, distance_m
FROM position_distances
WHERE place <> other AND distance_m <= 500000
QUALIFY neighbour_no <= 3
