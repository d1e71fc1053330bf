-- uses: trip_ends
SELECT level, floor((e.x + 180) * 2 ^ level / 360)::BIGINT AS x,
       floor((e.y + 90) * 2 ^ level / 180)::BIGINT AS y,
       count(*) FILTER (side = 'pickup') AS pickups, count(*) FILTER (side = 'dropoff') AS dropoffs
FROM (SELECT *, unnest([12, 14, 16, 18]) AS level FROM trip_ends WHERE is_valid) e
GROUP BY 1, 2, 3
