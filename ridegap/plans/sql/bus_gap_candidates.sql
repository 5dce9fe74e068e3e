-- The real places among the 15 busiest destinations without an airport bus.
SELECT row_number() OVER (ORDER BY trip_count DESC, do_location_id) AS demand_rank,
       do_location_id, zone, borough, trip_count, avg_distance_mi, avg_fare
FROM (SELECT * FROM zone_transit_status WHERE NOT has_bus_route ORDER BY trip_count DESC, do_location_id LIMIT 15)
ANTI JOIN pseudo_zones ON do_location_id = locationid
