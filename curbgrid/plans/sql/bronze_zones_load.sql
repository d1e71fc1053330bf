SELECT file_name, document IS NOT NULL AS readable, document ->> 'type' AS type,
       CASE WHEN json_type(document, '$.features') = 'ARRAY'
            THEN json_array_length(document, '$.features')::INT END AS feature_count
FROM (
    SELECT file_name, try_cast(body AS JSON) AS parsed,
           CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document
    FROM zone_files
)
