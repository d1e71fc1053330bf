-- uses: downloaded_features, release_shapes
SELECT type,
       json_transform(feature -> 'properties', '{"objectid": "VARCHAR", "location_id": "VARCHAR",
                      "zone": "VARCHAR", "borough": "VARCHAR"}') AS properties,
       CASE kind
           WHEN 'Point' THEN printf('POINT (%.6f %.6f)', point[1], point[2])
           WHEN 'LineString' THEN 'LINESTRING ('
               || nullif(array_to_string([printf('%.6f %.6f', p[1], p[2]) FOR p IN line], ', '), '')
               || ')'
           WHEN 'Polygon' THEN 'POLYGON ' || polygons
           WHEN 'MultiPolygon' THEN 'MULTIPOLYGON (' || polygons || ')'
       END AS geometry
FROM (
    SELECT type, feature, feature ->> '$.geometry.type' AS kind,
           try_cast(feature ->> '$.geometry.coordinates' AS DOUBLE[]) AS point,
           try_cast(feature ->> '$.geometry.coordinates' AS DOUBLE[][]) AS line,
           array_to_string(['(' || array_to_string(['(' || array_to_string(
               [printf('%.6f %.6f', p[1], p[2]) FOR p IN ring],
               ', ') || ')' FOR ring IN rings], ', ') || ')' FOR rings IN shape], ', ') AS polygons
    FROM downloaded_features LEFT JOIN (FROM release_shapes WHERE is_new) USING (id)
)
