-- One row per feature of the downloaded files that are valid JSON.
SELECT file_name || '#' || generate_subscripts(features, 1) AS id, type, unnest(features) AS feature
FROM (
    SELECT file_name, document ->> 'type' AS type, document -> '$.features[*]' AS features
    FROM (SELECT file_name, try_cast(body AS JSON) AS document FROM zone_files)
)
