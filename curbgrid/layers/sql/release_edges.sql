-- The edges of both releases, with the numbers of their polygon and ring.
-- uses: release_shapes
SELECT is_new, id, zone, borough, polygon_number, ring_number,
       a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_number, unnest(rings) AS ring
        FROM (
            SELECT * EXCLUDE (shape), generate_subscripts(shape, 1) AS polygon_number,
                   unnest(shape) AS rings
            FROM release_shapes
        )
    )
)
