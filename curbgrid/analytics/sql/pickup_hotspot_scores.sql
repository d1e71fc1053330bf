-- uses: trip_ends, point_zones
WITH counts AS (
    SELECT floor((e.x + 180) * 65536 / 360)::BIGINT AS x, floor((e.y + 90) * 65536 / 180)::BIGINT AS y,
           count(*) AS pickups
    FROM trip_ends e SEMI JOIN point_zones USING (x, y)
    WHERE side = 'pickup'
    GROUP BY 1, 2
), rectangle AS (
    SELECT x, y, coalesce(pickups, 0) AS own,
           count(*) OVER () AS n, avg(own) OVER () AS m, stddev_pop(own) OVER () AS s
    FROM (
        SELECT x, unnest(ys) AS y
        FROM (SELECT unnest(range(min(x), max(x) + 1)) AS x, range(min(y), max(y) + 1) AS ys FROM counts)
    ) LEFT JOIN counts USING (x, y)
)
SELECT a.x, a.y, a.own AS pickups, sum(b.own)::BIGINT AS block_pickups,
       (sum(b.own) - a.m * count(*))
           / nullif(a.s * sqrt(count(*) * (a.n - count(*)) / greatest(a.n - 1, 1)), 0) AS z_score
FROM rectangle a JOIN rectangle b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
GROUP BY a.x, a.y, a.own, a.n, a.m, a.s
