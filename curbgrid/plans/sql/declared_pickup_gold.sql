-- uses: exploration_run
SELECT trip_distance, pickup_geom, pickup_zone, dropoff_geom, pickup_cell, dropoff_cell
FROM exploration_run
