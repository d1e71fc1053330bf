-- uses: described_trips
SELECT trip_distance, pickup_datetime, dropoff_datetime, pickup_geom, dropoff_geom, total_amount,
       pickup_cell, dropoff_cell, trip_line
FROM described_trips
