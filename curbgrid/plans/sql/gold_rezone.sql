-- uses: trip_ends, point_zones, point_features
WITH before AS (
    SELECT x, y, list_sort(list_distinct(list(zone))) AS names FROM point_zones GROUP BY ALL
), after AS (
    SELECT x, y, list_sort(list_distinct(list(zone))) AS names FROM point_features GROUP BY ALL
)
SELECT trip_id, side, coalesce(before.names, []) AS old_zones, coalesce(after.names, []) AS new_zones
FROM trip_ends LEFT JOIN before USING (x, y) LEFT JOIN after USING (x, y)
WHERE old_zones <> new_zones
