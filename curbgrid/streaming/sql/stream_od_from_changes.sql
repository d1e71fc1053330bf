-- uses: changed_trips
SELECT pickup_objectid, dropoff_objectid, count(*) AS trips FROM changed_trips GROUP BY ALL
