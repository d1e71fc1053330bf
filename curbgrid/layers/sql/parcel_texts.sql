-- Every parcel with its shape as written, or null if the text isn't a complete (multi)polygon.
SELECT parcel_id, land_use, geometry,
       try_cast(CASE WHEN outline = 'POLYGON P' THEN '[' || lists || ']'
                     WHEN regexp_full_match(outline, 'MULTIPOLYGON\( P(, P)*\)') THEN lists
                END AS DOUBLE[][][][]) AS shape
FROM (
    SELECT *,
           regexp_replace(regexp_replace(upper(geometry),
               '([-+]?[0-9.]+(?:E[-+]?\d+)?)\s+([-+]?[0-9.]+(?:E[-+]?\d+)?)', '[\1,\2]', 'g'),
               '\s', '', 'g') AS bracketed,
           regexp_replace(regexp_replace(bracketed,
               '\(\[[^\]]*\](,\[[^\]]*\])*\)', ' R', 'g'), '\( R(, R)*\)', ' P', 'g') AS outline,
           translate(regexp_replace(bracketed, '^[A-Z]+', ''), '()', '[]') AS lists
    FROM land_parcels
)
