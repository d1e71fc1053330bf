-- uses: described_trips, zoned_trips
SELECT pickup_date, count(*) FILTER (NOT is_gold) AS trips, count(*) FILTER (is_gold) AS gold_rows,
       sum(trip_distance) FILTER (isfinite(trip_distance)) AS total_distance
FROM (
    SELECT pickup_date, true AS is_gold, trip_distance FROM zoned_trips
    UNION ALL
    SELECT pickup_date, false, NULL FROM described_trips
)
GROUP BY ALL
