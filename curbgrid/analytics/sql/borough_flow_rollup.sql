-- uses: zoned_trips
SELECT pickup_borough, dropoff_borough, count(DISTINCT trip_id) AS trips
FROM (
    SELECT trip_id, coalesce(pickup_borough, 'unknown') AS pickup_borough,
           coalesce(dropoff_borough, 'unknown') AS dropoff_borough
    FROM zoned_trips
)
GROUP BY CUBE (pickup_borough, dropoff_borough)
