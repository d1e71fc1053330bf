-- uses: zone_edges, zone_measures, zoned_pickups
WITH densities AS (
    SELECT objectid, count(trip_id) / area AS density
    FROM zone_measures LEFT JOIN zoned_pickups USING (objectid)
    WHERE area > 0
    GROUP BY objectid, area
), borders AS (
    SELECT objectid, list_sort([[x1, y1], [x2, y2]]) AS edge FROM zone_edges WHERE [x1, y1] <> [x2, y2]
), pairs AS (
    SELECT DISTINCT a.objectid, b.objectid AS neighbour
    FROM borders a JOIN borders b ON a.edge = b.edge AND a.objectid <> b.objectid
)
SELECT own.objectid, own.density, count(other.density)::INT AS neighbours,
       avg(other.density) AS neighbour_density
FROM densities own
LEFT JOIN pairs USING (objectid)
LEFT JOIN densities other ON other.objectid = neighbour
GROUP BY ALL
