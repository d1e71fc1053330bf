-- uses: point_zones
WITH lowest AS (
    SELECT x, y, min(objectid) AS objectid, arg_min_null(borough, objectid) AS borough FROM point_zones GROUP BY ALL
), by_zone AS (
    SELECT trip_id, trip_distance, total_amount, pickup_datetime::DATE AS day,
           p.objectid AS p_id, d.objectid AS d_id, p.borough AS p_borough, d.borough AS d_borough,
           count(DISTINCT trip_id) OVER (PARTITION BY pickup_datetime::DATE, p.objectid, d.objectid) >= 5 AS fine
    FROM taxi_trips
    LEFT JOIN lowest p ON p.x = pickup_longitude AND p.y = pickup_latitude
    LEFT JOIN lowest d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
), by_borough AS (
    SELECT *, count(DISTINCT trip_id) OVER (PARTITION BY fine, day, p_borough, d_borough) >= 5 AS shown FROM by_zone
)
SELECT CASE WHEN fine THEN 'zone' WHEN shown THEN 'borough' ELSE 'hidden' END AS detail,
       CASE WHEN shown THEN day END AS pickup_date,
       CASE WHEN shown THEN p_borough END AS pickup_borough, CASE WHEN shown THEN d_borough END AS dropoff_borough,
       CASE WHEN fine THEN p_id END AS pickup_objectid, CASE WHEN fine THEN d_id END AS dropoff_objectid,
       trip_distance, total_amount
FROM by_borough
