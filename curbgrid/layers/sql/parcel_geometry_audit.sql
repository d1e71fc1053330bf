-- Crossings are tested on whole numbers, which is exact for up to nine decimals.
-- uses: parcel_texts, parcel_edges
WITH exact AS (
    SELECT parcel_id, (COLUMNS('^[xy][12]$') * 1e9)::HUGEINT FROM parcel_edges
), crossing AS (
    SELECT parcel_id
    FROM exact a JOIN exact b USING (parcel_id)
    WHERE least(a.y1, a.y2) < greatest(b.y1, b.y2) AND least(b.y1, b.y2) < greatest(a.y1, a.y2)
      AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
)
SELECT parcel_id, CASE
    WHEN geometry IS NULL OR regexp_full_match(geometry, '\s*') THEN 'missing'
    WHEN regexp_full_match(upper(geometry), '\s*(MULTI)?POLYGON\s+EMPTY\s*') THEN 'empty'
    WHEN shape IS NULL THEN 'not_polygon'
    WHEN len([r FOR r IN flatten(shape) IF len(r) < 4]) > 0 THEN 'short_ring'
    WHEN len([r FOR r IN flatten(shape) IF r[1] <> r[-1]]) > 0 THEN 'open_ring'
    WHEN parcel_id IN (FROM crossing) THEN 'self_crossing'
    ELSE 'valid' END AS status
FROM parcel_texts
