-- uses: trip_ends, place_distances
SELECT trip_id, nearest.place_id, nearest.metres AS distance_m
FROM trip_ends LEFT JOIN (
    SELECT x, y, min({'rounded': round(metres, 7), 'place_id': place_id, 'metres': metres}) AS nearest
    FROM place_distances
    WHERE kind = 'station'
    GROUP BY ALL
) USING (x, y)
WHERE side = 'dropoff' AND is_valid
