-- uses: zoned_trips
SELECT trip_id, pickup_datetime, trip_distance, pickup_geom, dropoff_geom, pickup_zone, dropoff_zone
FROM zoned_trips
