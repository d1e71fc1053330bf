-- uses: described_trips
SELECT trip_id, NOT valid_pickup AS bad_pickup, NOT valid_dropoff AS bad_dropoff,
       coalesce(seconds < 0, true) AS bad_times,
       coalesce(NOT isfinite(trip_distance) OR trip_distance < 0, true) AS bad_distance,
       coalesce(NOT isfinite(total_amount) OR total_amount < 0, true) AS bad_amount,
       NOT (bad_pickup OR bad_dropoff OR bad_times OR bad_distance OR bad_amount) AS accepted
FROM described_trips
