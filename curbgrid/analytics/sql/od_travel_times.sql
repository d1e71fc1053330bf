-- uses: zoned_trips
SELECT pickup_objectid, dropoff_objectid, (hour(pickup_datetime) // 6 * 6)::INT AS from_hour,
       count(*) AS trips, median(seconds) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM zoned_trips
WHERE seconds BETWEEN 60 AND 10800
GROUP BY ALL
