-- Every row of both trip tables under common names, with what cleaning makes of it.
SELECT *,
       CASE WHEN do_location_id IS NULL OR coalesce(isnan(trip_distance) OR isnan(fare_amount), true) THEN 'incomplete'
            WHEN trip_distance <= 0 OR fare_amount <= 0 THEN 'not_positive'
            ELSE 'valid' END AS verdict
FROM (
    SELECT 'yellow' AS service_type, 'yellow' AS operator,
           * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
                     pulocationid AS pu_location_id, dolocationid AS do_location_id)
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'hvfhv' AS service_type,
           CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber' WHEN 'HV0004' THEN 'Via'
                                  WHEN 'HV0005' THEN 'Lyft' ELSE hvfhs_license_num END AS operator,
           * RENAME (pulocationid AS pu_location_id, dolocationid AS do_location_id,
                     trip_miles AS trip_distance, base_passenger_fare AS fare_amount)
    FROM fhvhv_tripdata
)
