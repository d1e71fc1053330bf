-- uses: changed_trips
SELECT trip_id, pickup_datetime, trip_distance, total_amount, pickup_zone, dropoff_zone, change_id
FROM changed_trips
