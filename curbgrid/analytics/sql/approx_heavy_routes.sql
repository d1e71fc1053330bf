-- uses: described_trips
SELECT *
FROM (
    SELECT floor((pickup_longitude + 180) * 32768 / 360)::BIGINT AS pickup_x,
           floor((pickup_latitude + 90) * 32768 / 180)::BIGINT AS pickup_y,
           floor((dropoff_longitude + 180) * 32768 / 360)::BIGINT AS dropoff_x,
           floor((dropoff_latitude + 90) * 32768 / 180)::BIGINT AS dropoff_y, count(*) AS trips
    FROM described_trips
    WHERE valid_pickup AND valid_dropoff
    GROUP BY ALL
)
QUALIFY trips * 2000 >= sum(trips) OVER ()
