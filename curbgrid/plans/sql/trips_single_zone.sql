-- uses: point_zones, zone_measures
WITH chosen AS (
    SELECT x, y, min(objectid) AS objectid, arg_min_null(zone, objectid) AS zone
    FROM (
        SELECT point_zones.*
        FROM point_zones JOIN zone_measures USING (objectid)
        QUALIFY area <= min(area) OVER (PARTITION BY x, y) * (1 + 1e-6)
    )
    GROUP BY ALL
)
SELECT trip_id, total_amount, p.objectid AS pickup_objectid, p.zone AS pickup_zone,
       d.objectid AS dropoff_objectid, d.zone AS dropoff_zone
FROM taxi_trips
LEFT JOIN chosen p ON p.x = pickup_longitude AND p.y = pickup_latitude
LEFT JOIN chosen d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
