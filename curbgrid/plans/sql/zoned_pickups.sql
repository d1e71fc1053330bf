-- One row per trip and pickup zone.
-- uses: described_trips, point_zones
SELECT t.*, objectid, zone, borough
FROM described_trips t JOIN point_zones ON x = pickup_longitude AND y = pickup_latitude
