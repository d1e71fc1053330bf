-- uses: trip_points, trip_ends, parcel_edges
SELECT trip_id, side, parcel_id, land_use
FROM (
    SELECT x, y, parcel_id
    FROM trip_points JOIN parcel_edges ON least(y1, y2) <= y AND y < greatest(y1, y2)
    WHERE x < if(y1 < y2, x1, x2) + (y - least(y1, y2)) * ((x2 - x1) / (y2 - y1))
    GROUP BY ALL
    HAVING count(*) % 2 = 1
) JOIN trip_ends USING (x, y) JOIN land_parcels USING (parcel_id)
