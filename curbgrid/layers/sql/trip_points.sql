-- Every distinct finite point at which a trip, or a changed trip, starts or ends.
SELECT DISTINCT x, y
FROM (
    SELECT unnest([pickup_longitude, dropoff_longitude]) AS x,
           unnest([pickup_latitude, dropoff_latitude]) AS y
    FROM (FROM taxi_trips UNION ALL BY NAME FROM trip_changes)
)
WHERE isfinite(x) AND isfinite(y)
