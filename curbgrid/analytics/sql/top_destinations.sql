-- uses: zoned_trips
SELECT pickup_objectid,
       row_number() OVER (PARTITION BY pickup_objectid ORDER BY trips DESC, dropoff_objectid)::INT
           AS position,
       dropoff_objectid, trips, trips / sum(trips) OVER (PARTITION BY pickup_objectid) AS share
FROM (SELECT pickup_objectid, dropoff_objectid, count(*) AS trips FROM zoned_trips GROUP BY ALL)
QUALIFY position <= 5
