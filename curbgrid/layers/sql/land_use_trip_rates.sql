-- uses: parcel_measures, parcel_trip_join
SELECT coalesce(nullif(lower(trim(regexp_replace(land_use, '\s+', ' ', 'g'))), ''), 'unknown') AS land_use,
       count(*) AS parcels,
       sum(area_m2) / 1e4 AS hectares,
       coalesce(sum(begun), 0)::BIGINT AS pickups,
       coalesce(sum(ended), 0)::BIGINT AS dropoffs,
       (pickups + dropoffs) / nullif(hectares, 0) AS ends_per_hectare
FROM land_parcels
JOIN parcel_measures USING (parcel_id)
LEFT JOIN (
    SELECT parcel_id, count_if(side = 'pickup') AS begun, count_if(side = 'dropoff') AS ended
    FROM parcel_trip_join
    GROUP BY ALL
) USING (parcel_id)
GROUP BY 1
