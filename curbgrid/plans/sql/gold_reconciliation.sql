-- uses: described_trips, point_zones
WITH matches AS (SELECT x, y, count(*)::INT AS zones FROM point_zones GROUP BY ALL)
SELECT coalesce(p.zones, 0) AS pickup_matches, coalesce(d.zones, 0) AS dropoff_matches,
       trip_line IS NULL AS lacks_point, count(*) AS trips,
       coalesce(sum(p.zones * d.zones), 0)::BIGINT AS gold_rows
FROM described_trips
LEFT JOIN matches p ON p.x = pickup_longitude AND p.y = pickup_latitude
LEFT JOIN matches d ON d.x = dropoff_longitude AND d.y = dropoff_latitude
GROUP BY ALL
