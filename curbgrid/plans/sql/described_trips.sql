-- The raw trips with everything that follows from a single row.
SELECT *,
       CASE WHEN isfinite(pickup_longitude + pickup_latitude)
            THEN printf('POINT (%.6f %.6f)', pickup_longitude, pickup_latitude) END AS pickup_geom,
       CASE WHEN isfinite(dropoff_longitude + dropoff_latitude)
            THEN printf('POINT (%.6f %.6f)', dropoff_longitude, dropoff_latitude) END AS dropoff_geom,
       'LINESTRING (' || pickup_geom[8:-2] || ', ' || dropoff_geom[8:-2] || ')' AS trip_line,
       CASE WHEN pickup_longitude >= -180 AND pickup_longitude < 180
             AND pickup_latitude >= -90 AND pickup_latitude < 90
            THEN (16::BIGINT << 58) + try_cast(floor((pickup_longitude + 180) * 65536 / 360) * 2 ^ 29
                 + floor((pickup_latitude + 90) * 65536 / 180) AS BIGINT) END AS pickup_cell,
       CASE WHEN dropoff_longitude >= -180 AND dropoff_longitude < 180
             AND dropoff_latitude >= -90 AND dropoff_latitude < 90
            THEN (16::BIGINT << 58) + try_cast(floor((dropoff_longitude + 180) * 65536 / 360) * 2 ^ 29
                 + floor((dropoff_latitude + 90) * 65536 / 180) AS BIGINT) END AS dropoff_cell,
       coalesce(abs(pickup_longitude) < 180 AND abs(pickup_latitude) < 90
                AND (pickup_longitude <> 0 OR pickup_latitude <> 0), false) AS valid_pickup,
       coalesce(abs(dropoff_longitude) < 180 AND abs(dropoff_latitude) < 90
                AND (dropoff_longitude <> 0 OR dropoff_latitude <> 0), false) AS valid_dropoff,
       (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds,
       pickup_datetime::DATE AS pickup_date
FROM taxi_trips
