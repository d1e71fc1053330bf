-- The great-circle metres from every valid trip point to every place that has a valid point.
-- uses: trip_points
SELECT x, y, place_id, kind,
       12742000 * asin(sqrt(least(1, sin(radians(latitude - y) / 2) ^ 2
           + cos(radians(y)) * cos(radians(latitude)) * sin(radians(longitude - x) / 2) ^ 2))) AS metres
FROM (
    SELECT x, y, unnest((
        SELECT list(city_places)
        FROM city_places
        WHERE abs(longitude) < 180 AND abs(latitude) < 90 AND (longitude <> 0 OR latitude <> 0)
    ), recursive := true)
    FROM trip_points
    WHERE abs(x) < 180 AND abs(y) < 90 AND (x <> 0 OR y <> 0)
)
