-- One row per trip, pickup zone and dropoff zone.
-- uses: described_trips, point_zones
SELECT t.*, p.objectid AS pickup_objectid, p.zone AS pickup_zone, p.borough AS pickup_borough,
       d.objectid AS dropoff_objectid, d.zone AS dropoff_zone, d.borough AS dropoff_borough
FROM described_trips t
JOIN point_zones p ON p.x = pickup_longitude AND p.y = pickup_latitude
JOIN point_zones d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
