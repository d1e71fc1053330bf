-- The edges of the zones in use.
-- uses: release_edges
SELECT try_cast(id AS BIGINT) AS objectid, * EXCLUDE (id, is_new) FROM release_edges WHERE NOT is_new
