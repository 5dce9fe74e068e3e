-- Both trip tables in their shared columns.
SELECT service_type, operator, pickup_datetime, pu_location_id, do_location_id, trip_distance, fare_amount
FROM trip_rows
