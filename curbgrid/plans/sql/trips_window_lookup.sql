SELECT trip_id, pickup_datetime, pickup_longitude, pickup_latitude, trip_distance, total_amount
FROM taxi_trips
WHERE pickup_longitude BETWEEN -73.77 AND -73.74 AND pickup_latitude BETWEEN 40.76 AND 40.79
