-- uses: described_trips
SELECT trip_id, trip_distance, pickup_datetime, dropoff_datetime, pickup_geom, dropoff_geom, total_amount
FROM (SELECT DISTINCT * FROM described_trips)
