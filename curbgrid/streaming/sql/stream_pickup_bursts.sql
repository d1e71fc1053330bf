-- uses: zoned_pickups
WITH marked AS (
    SELECT objectid, pickup_datetime AS moment,
           moment > lag(moment) OVER (PARTITION BY objectid ORDER BY moment) + INTERVAL 600 SECOND
               AS is_break
    FROM zoned_pickups
    WHERE pickup_datetime IS NOT NULL
)
SELECT objectid, min(moment) AS first_pickup, max(moment) AS last_pickup, count(*) AS pickups
FROM (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY objectid ORDER BY moment) AS burst FROM marked
)
GROUP BY objectid, burst
