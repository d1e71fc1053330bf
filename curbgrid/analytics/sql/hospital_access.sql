-- uses: zoned_pickups, place_distances
SELECT objectid, count(trip_id) AS hospital_trips, median(seconds) AS median_seconds,
       median(total_amount) FILTER (isfinite(total_amount)) AS median_amount
FROM taxi_zones LEFT JOIN (
    FROM zoned_pickups
    SEMI JOIN (FROM place_distances WHERE kind = 'hospital' AND metres <= 150)
        ON x = dropoff_longitude AND y = dropoff_latitude
    WHERE seconds BETWEEN 60 AND 10800
) USING (objectid)
GROUP BY objectid
