-- uses: downloaded_features, release_edges
WITH names AS (
    SELECT properties.zone AS zone, false AS is_new FROM taxi_zones
    UNION ALL
    SELECT feature ->> '$.properties.zone', true FROM downloaded_features
), reshaped AS (
    SELECT zone
    FROM release_edges
    WHERE [x1, y1] <> [x2, y2]
    GROUP BY zone, list_sort([[x1, y1], [x2, y2]])
    HAVING min(is_new) = max(is_new)
)
SELECT zone, count(*) FILTER (NOT is_new) AS old_features, count(*) FILTER (is_new) AS new_features,
       CASE WHEN old_features = 0 THEN 'added' WHEN new_features = 0 THEN 'removed'
            WHEN zone IN (FROM reshaped) THEN 'reshaped' ELSE 'same' END AS status
FROM names
WHERE zone IS NOT NULL
GROUP BY zone
