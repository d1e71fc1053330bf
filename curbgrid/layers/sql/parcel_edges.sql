-- The edges of the well-formed parcels, with the numbers of their polygon and ring.
-- uses: parcel_texts
SELECT parcel_id, polygon_number, ring_number, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_number, unnest(rings) AS ring
        FROM (
            SELECT parcel_id, generate_subscripts(shape, 1) AS polygon_number, unnest(shape) AS rings
            FROM parcel_texts
            WHERE len([r FOR r IN flatten(shape) IF len(r) < 4 OR r[1] <> r[-1]]) = 0
        )
    )
)
