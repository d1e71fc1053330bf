-- uses: zoned_pickups
WITH gaps AS (
    SELECT objectid, moment,
           (epoch_us(lead(moment) OVER (PARTITION BY objectid ORDER BY moment)) - epoch_us(moment))
               / 1e6 AS gap
    FROM (
        SELECT DISTINCT objectid, pickup_datetime AS moment
        FROM zoned_pickups
        WHERE pickup_date BETWEEN DATE '2024-01-15' AND DATE '2024-03-10'
    )
    QUALIFY gap IS NOT NULL
)
SELECT objectid, count(*) FILTER (gap > 3600) AS long_gaps, max(gap) AS longest_gap_seconds,
       first(moment ORDER BY gap DESC, moment) AS longest_gap_start
FROM taxi_zones LEFT JOIN gaps USING (objectid)
GROUP BY objectid
