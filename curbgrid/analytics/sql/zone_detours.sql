-- uses: zoned_pickups, point_zones
SELECT objectid, count(*) AS trips, median(ratio) AS median_ratio,
       count(*) FILTER (ratio > 2) AS long_way_trips
FROM (
    SELECT objectid,
           12742000 * asin(sqrt(sin(radians(y - pickup_latitude) / 2) ^ 2
               + cos(radians(pickup_latitude)) * cos(radians(y))
                 * sin(radians(x - pickup_longitude) / 2) ^ 2)) AS metres,
           trip_distance * 1609.344 / metres AS ratio
    FROM zoned_pickups
    JOIN (SELECT DISTINCT x, y FROM point_zones) ON x = dropoff_longitude AND y = dropoff_latitude
    WHERE isfinite(trip_distance) AND trip_distance > 0
)
WHERE metres >= 500
GROUP BY objectid
