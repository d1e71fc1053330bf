-- uses: described_trips, point_features
SELECT trip_distance, pickup_geom, dropoff_geom, pickup_cell, dropoff_cell,
       p.zone AS pickup_zone, d.zone AS dropoff_zone, trip_line
FROM described_trips
JOIN point_features p ON p.x = pickup_longitude AND p.y = pickup_latitude
JOIN point_features d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
