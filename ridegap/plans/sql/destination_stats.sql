-- Trips, distance and fare per destination id.
SELECT * EXCLUDE (zone, borough, fare_median) FROM origin_zone_stats
