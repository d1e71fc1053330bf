-- uses: parcel_edges
WITH boxes AS (
    SELECT parcel_id, min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y,
           111195 * cos(radians((min_y + max_y) / 2)) AS x_scale
    FROM parcel_edges
    GROUP BY parcel_id
), rings AS (
    SELECT parcel_id, polygon_number, ring_number, count(*) + 1 AS positions,
           abs(sum((x1 - min_x + (x2 - min_x)) * (y2 - y1))) / 2 AS area,
           sum(sqrt(((x2 - x1) * x_scale) ^ 2 + ((y2 - y1) * 111195) ^ 2)) AS length
    FROM parcel_edges JOIN boxes USING (parcel_id)
    GROUP BY ALL
)
SELECT parcel_id, count_if(ring_number = 1)::INT AS polygons, count_if(ring_number > 1)::INT AS holes,
       sum(positions)::INT AS positions, min_x, min_y, max_x, max_y,
       sum(if(ring_number = 1, area, -area) * x_scale * 111195) AS area_m2,
       sum(length) AS perimeter_m
FROM rings JOIN boxes USING (parcel_id)
GROUP BY ALL
