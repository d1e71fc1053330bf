-- The zones in use that contain each point: a ray to the east crosses an odd number of their edges.
-- uses: trip_points, zone_edges
SELECT x, y, objectid, zone, borough
FROM trip_points JOIN (
    SELECT *, unnest(range((least(y1, y2) * 1e3)::INT, (greatest(y1, y2) * 1e3)::INT + 1)) AS band
    FROM zone_edges
) ON band = try_cast(y * 1e3 AS INT)
WHERE least(y1, y2) <= y AND y < greatest(y1, y2)
  AND x < if(y1 < y2, x1, x2) + (y - least(y1, y2)) * ((x2 - x1) / (y2 - y1))
GROUP BY ALL
HAVING count(*) % 2 = 1
