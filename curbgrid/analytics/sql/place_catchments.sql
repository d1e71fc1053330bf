-- uses: trip_ends, place_distances
SELECT place_id, kind,
       if(is_located, count(*) FILTER (side = 'pickup'), NULL) AS pickups,
       if(is_located, count(*) FILTER (side = 'dropoff'), NULL) AS dropoffs
FROM (
    SELECT place_id, kind,
           abs(longitude) < 180 AND abs(latitude) < 90 AND (longitude <> 0 OR latitude <> 0) AS is_located
    FROM city_places
) LEFT JOIN (
    SELECT place_id, side FROM trip_ends JOIN place_distances USING (x, y) WHERE metres <= 400
) USING (place_id)
GROUP BY place_id, kind, is_located
