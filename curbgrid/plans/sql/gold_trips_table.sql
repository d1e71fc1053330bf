-- uses: zoned_trips
SELECT trip_distance, pickup_geom, dropoff_geom, pickup_cell, dropoff_cell,
       pickup_zone, dropoff_zone, trip_line
FROM zoned_trips
