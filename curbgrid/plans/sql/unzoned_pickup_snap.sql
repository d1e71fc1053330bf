-- uses: trip_ends, point_zones, zone_edges
WITH unzoned AS (
    SELECT trip_id, x, y
    FROM trip_ends ANTI JOIN point_zones USING (x, y)
    WHERE side = 'pickup' AND is_valid
), distances AS (
    SELECT x, y, objectid,
           min(sqrt((x - x1 - along * (x2 - x1)) ^ 2 + (y - y1 - along * (y2 - y1)) ^ 2)) AS distance
    FROM (
        SELECT *, greatest(0, least(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
                                       / greatest((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 1e-300))) AS along
        FROM unzoned JOIN zone_edges ON y BETWEEN least(y1, y2) - 0.006 AND greatest(y1, y2) + 0.006
    )
    GROUP BY ALL
), nearest AS (
    SELECT x, y, min(objectid) AS objectid, arg_min(distance, objectid) AS distance
    FROM (
        FROM distances
        WHERE distance <= 0.005
        QUALIFY distance <= min(distance) OVER (PARTITION BY x, y) + 1e-12
    )
    GROUP BY ALL
)
SELECT trip_id, x AS pickup_longitude, y AS pickup_latitude, objectid, distance
FROM unzoned LEFT JOIN nearest USING (x, y)
