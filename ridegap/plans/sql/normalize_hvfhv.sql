-- Ride-hail trips in the common columns.
SELECT * FROM unified_trips WHERE service_type = 'hvfhv'
