-- uses: described_trips
WITH used AS MATERIALIZED (
    SELECT row_number() OVER () AS n, trip_id, pickup_date, epoch_us(pickup_datetime) AS t,
           radians(pickup_longitude) AS x1, radians(pickup_latitude) AS y1,
           radians(dropoff_longitude) AS x2, radians(dropoff_latitude) AS y2
    FROM described_trips
    WHERE valid_pickup AND valid_dropoff AND pickup_datetime IS NOT NULL
), partnered AS (
    SELECT a.n
    FROM used a JOIN used b ON b.t BETWEEN a.t - 300000000 AND a.t + 300000000
    WHERE a.trip_id <> b.trip_id
      AND 12742000 * asin(sqrt(least(1, greatest(
          sin((a.y1 - b.y1) / 2) ^ 2 + cos(a.y1) * cos(b.y1) * sin((a.x1 - b.x1) / 2) ^ 2,
          sin((a.y2 - b.y2) / 2) ^ 2 + cos(a.y2) * cos(b.y2) * sin((a.x2 - b.x2) / 2) ^ 2)))) <= 200
)
SELECT pickup_date, count(*) AS trips, count(*) FILTER (n IN (FROM partnered)) AS shareable
FROM used
GROUP BY ALL
