-- The downloaded features that contain each point.
-- uses: trip_points, release_edges
SELECT x, y, id, zone
FROM trip_points JOIN (
    SELECT *, unnest(range((least(y1, y2) * 1e3)::INT, (greatest(y1, y2) * 1e3)::INT + 1)) AS band
    FROM release_edges
) ON band = try_cast(y * 1e3 AS INT)
WHERE is_new AND least(y1, y2) <= y AND y < greatest(y1, y2)
  AND x < if(y1 < y2, x1, x2) + (y - least(y1, y2)) * ((x2 - x1) / (y2 - y1))
GROUP BY ALL
HAVING count(*) % 2 = 1
