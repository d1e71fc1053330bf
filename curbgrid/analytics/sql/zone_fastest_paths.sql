-- uses: zoned_trips
WITH RECURSIVE links AS (
    SELECT pickup_objectid AS a, dropoff_objectid AS b, median(seconds) AS cost
    FROM zoned_trips
    WHERE seconds BETWEEN 60 AND 10800 AND pickup_objectid <> dropoff_objectid
    GROUP BY ALL
    HAVING count(*) >= 3
), paths(a, b, cost) USING KEY (a, b) AS (
    FROM links
    UNION ALL
    SELECT step.*
    FROM (
        SELECT paths.a, links.b, min(paths.cost + links.cost) AS cost
        FROM paths JOIN links ON links.a = paths.b AND links.b <> paths.a
        GROUP BY ALL
    ) step LEFT JOIN recurring.paths known USING (a, b)
    WHERE known.cost IS NULL OR step.cost < known.cost
)
SELECT a AS from_objectid, b AS to_objectid, paths.cost AS seconds, links.cost AS direct_seconds
FROM paths LEFT JOIN links USING (a, b)
