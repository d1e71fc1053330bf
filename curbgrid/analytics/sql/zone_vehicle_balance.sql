-- uses: trip_ends, point_zones
SELECT *, sum(arrivals - departures)
              OVER (PARTITION BY objectid, hour_start::DATE ORDER BY hour_start)::BIGINT AS running_balance
FROM (
    SELECT objectid, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (side = 'pickup') AS departures, count(*) FILTER (side = 'dropoff') AS arrivals
    FROM trip_ends JOIN point_zones USING (x, y)
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
