-- uses: zoned_trips
SELECT trip_id, trip_distance, pickup_objectid, pickup_zone, dropoff_objectid, dropoff_zone
FROM zoned_trips
