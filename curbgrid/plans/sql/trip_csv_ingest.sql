WITH split AS (
    SELECT line_id, [nullif(trim(field, ' ' || chr(13)), '') FOR field IN split(raw_line, ',')] AS f
    FROM trip_csv_lines
), judged AS (
    SELECT line_id, CASE
        WHEN f IS NULL OR (len(f) = 1 AND f[1] IS NULL) THEN 'blank'
        WHEN f[1] = 'trip_id' THEN 'header'
        WHEN len(f) <> 17 THEN 'field_count'
        WHEN try_cast(f[1] AS BIGINT) IS NULL
          OR (f[5] IS NOT NULL AND try_cast(f[5] AS INT) IS NULL)
          OR len([v FOR v IN list_select(f, [1, 5]) IF NOT regexp_full_match(v, '-?\d+')]) > 0
          OR len([v FOR v IN list_select(f, [6, 7, 8, 11, 12, 14, 15, 16, 17])
                  IF NOT regexp_full_match(v, '-?\d+(\.\d+)?')]) > 0
          OR len([v FOR v IN f[3:4]
                  IF v <> coalesce(strftime(try_cast(v AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '')]) > 0
        THEN 'bad_value'
        ELSE 'ok' END AS status,
        if(status = 'ok', f, NULL) AS good
    FROM split
)
SELECT line_id, status, good[1]::BIGINT AS trip_id, good[2] AS vendorid,
       good[3]::TIMESTAMP AS pickup_datetime, good[4]::TIMESTAMP AS dropoff_datetime,
       good[5]::INT AS passenger_count, good[6]::DOUBLE AS trip_distance,
       good[7]::DOUBLE AS pickup_longitude, good[8]::DOUBLE AS pickup_latitude,
       good[9] AS ratecodeid, good[10] AS store_and_fwd_flag,
       good[11]::DOUBLE AS dropoff_longitude, good[12]::DOUBLE AS dropoff_latitude,
       good[13] AS payment_type, good[14]::DOUBLE AS fare_amount, good[15]::DOUBLE AS tip_amount,
       good[16]::DOUBLE AS tolls_amount, good[17]::DOUBLE AS total_amount
FROM judged
