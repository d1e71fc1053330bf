-- uses: zone_edges
SELECT objectid, properties.zone AS zone, area, length
FROM taxi_zones LEFT JOIN (
    SELECT objectid, sum(if(ring_number = 1, area, -area)) AS area, sum(length) AS length
    FROM (
        SELECT objectid, polygon_number, ring_number,
               abs(fsum((x1 + x2) * (y2 - y1))) / 2 AS area,
               sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS length
        FROM zone_edges
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (objectid)
