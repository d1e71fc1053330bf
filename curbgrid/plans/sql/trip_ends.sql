-- Two rows per trip, one for each end.
-- uses: described_trips
SELECT trip_id, unnest(['pickup', 'dropoff']) AS side,
       unnest([pickup_longitude, dropoff_longitude]) AS x,
       unnest([pickup_latitude, dropoff_latitude]) AS y,
       unnest([pickup_datetime, dropoff_datetime]) AS moment,
       unnest([valid_pickup, valid_dropoff]) AS is_valid
FROM described_trips
