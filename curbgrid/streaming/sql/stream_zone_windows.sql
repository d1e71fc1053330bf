-- uses: zoned_pickups
SELECT objectid, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(back) AS window_start,
       count(*) AS pickups, coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM zoned_pickups WHERE pickup_datetime IS NOT NULL)
GROUP BY ALL
