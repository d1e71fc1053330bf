-- The trips after all changes: one row per trip, pickup zone and dropoff zone.
-- uses: point_zones
SELECT t.*, p.objectid AS pickup_objectid, p.zone AS pickup_zone,
       d.objectid AS dropoff_objectid, d.zone AS dropoff_zone
FROM (
    FROM taxi_trips ANTI JOIN trip_changes USING (trip_id)
    UNION ALL BY NAME
    FROM (FROM trip_changes QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY -change_id) = 1)
    WHERE change_type <> 'delete'
) t
JOIN point_zones p ON p.x = pickup_longitude AND p.y = pickup_latitude
JOIN point_zones d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
