-- uses: described_trips, point_features
SELECT trip_distance, pickup_geom, dropoff_geom, pickup_cell, dropoff_cell,
       zone AS pickup_zone, trip_line
FROM described_trips JOIN point_features ON x = pickup_longitude AND y = pickup_latitude
