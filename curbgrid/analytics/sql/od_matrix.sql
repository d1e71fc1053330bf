-- uses: zoned_trips
SELECT pickup_zone, dropoff_zone, count(*) AS trips,
       avg(trip_distance) FILTER (isfinite(trip_distance)) AS mean_distance
FROM zoned_trips
GROUP BY ALL
