-- uses: zoned_pickups
SELECT objectid, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour,
       sum(n)::BIGINT AS pickups, sum(n) / sum(sum(n)) OVER (PARTITION BY objectid) AS share
FROM (
    SELECT objectid, (isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) AS slot, 1 AS n
    FROM zoned_pickups
    WHERE pickup_datetime IS NOT NULL
    UNION ALL
    SELECT objectid, unnest(range(168)), 0
    FROM (SELECT DISTINCT objectid FROM zoned_pickups WHERE pickup_datetime IS NOT NULL)
)
GROUP BY objectid, slot
