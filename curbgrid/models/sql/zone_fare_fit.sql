-- The price per minute is fitted to what miles leave unexplained; the error is taken row by row.
-- uses: zoned_pickups
WITH used AS (
    SELECT objectid, trip_distance AS miles, seconds / 60 AS minutes, fare_amount AS fare
    FROM zoned_pickups
    WHERE seconds BETWEEN 60 AND 10800 AND miles > 0 AND miles <= 100 AND fare > 0 AND fare <= 300
), beyond_miles AS (
    SELECT *, minutes - regr_slope(minutes, miles) OVER (PARTITION BY objectid) * miles AS extra
    FROM used
), timed AS (
    SELECT *, regr_slope(fare, extra) OVER (PARTITION BY objectid) AS per_minute FROM beyond_miles
), fitted AS (
    SELECT *, regr_slope(fare - per_minute * minutes, miles) OVER own AS per_mile,
           regr_intercept(fare - per_minute * minutes, miles) OVER own AS base_fare
    FROM timed
    WINDOW own AS (PARTITION BY objectid)
)
SELECT objectid, count(*) AS trips, base_fare, per_mile, per_minute,
       sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ^ 2)) AS rmse
FROM fitted
WHERE isfinite(per_mile + per_minute)
GROUP BY ALL
HAVING count(*) >= 30 AND min(miles) < max(miles) AND min(minutes) < max(minutes)
