-- uses: trip_ends, point_zones
SELECT objectid, properties.zone AS zone, properties.borough AS borough,
       count(*) FILTER (side = 'pickup') AS pickups, count(*) FILTER (side = 'dropoff') AS dropoffs,
       pickups / nullif((SELECT count(*) FROM taxi_trips), 0) AS pickup_share
FROM taxi_zones
LEFT JOIN (SELECT objectid, side FROM trip_ends JOIN point_zones USING (x, y)) USING (objectid)
GROUP BY objectid, properties
