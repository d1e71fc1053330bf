-- The well-formed polygons of the release in use and of the downloaded one.
-- uses: downloaded_features
SELECT *
FROM (
    SELECT is_new, id, zone, borough,
           try_cast(CASE kind WHEN 'Polygon' THEN '[' || coordinates || ']'
                              WHEN 'MultiPolygon' THEN coordinates END AS DOUBLE[][][][]) AS shape
    FROM (
        SELECT false AS is_new, objectid::VARCHAR AS id, properties.zone, properties.borough,
               geometry.type AS kind, geometry.coordinates
        FROM taxi_zones
        UNION ALL
        SELECT true, id, feature ->> '$.properties.zone', feature ->> '$.properties.borough',
               feature ->> '$.geometry.type', feature ->> '$.geometry.coordinates'
        FROM downloaded_features
    )
)
WHERE len(shape) > 0
  AND len([polygon FOR polygon IN shape IF len(polygon) = 0]) = 0
  AND len([ring FOR ring IN flatten(shape) IF len(ring) < 4 OR ring[1] <> ring[-1]]) = 0
