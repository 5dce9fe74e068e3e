-- Destinations with neither an airport bus nor a station.
SELECT do_location_id, zone, borough, trip_count, avg_distance_mi, avg_fare
FROM zone_transit_status
WHERE transit_status = 'gap'
