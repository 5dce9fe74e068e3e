-- Rows and pickup span per trip file.
SELECT service_type, source_file, count(*) AS row_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM trip_rows
GROUP BY ALL
