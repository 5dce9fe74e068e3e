-- Destinations without a station that airport buses pass through without ever stopping.
SELECT row_number() OVER (ORDER BY trip_count DESC, do_location_id) AS demand_rank,
       do_location_id, zone, borough, trip_count, avg_distance_mi, avg_fare, bus_route_count
FROM zone_transit_status
JOIN stop_based_bus_coverage ON do_location_id = location_id
ANTI JOIN pseudo_zones ON do_location_id = locationid
WHERE transit_status = 'bus_only' AND stopping_routes = 0
