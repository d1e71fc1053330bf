-- uses: described_trips, point_zones
WITH rides AS (
    SELECT borough, pickup_datetime, dropoff_datetime
    FROM described_trips
    JOIN (SELECT DISTINCT x, y, borough FROM point_zones WHERE borough IS NOT NULL)
        ON x = pickup_longitude AND y = pickup_latitude
    WHERE seconds BETWEEN 60 AND 10800
), instants AS (
    SELECT *, sum(step) OVER (PARTITION BY borough ORDER BY moment)::BIGINT AS under_way
    FROM (
        SELECT borough, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS step
        FROM rides
    )
)
SELECT borough, moment::DATE AS pickup_date, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM instants
WHERE step = 1
GROUP BY ALL
