-- Destinations with their stations.
SELECT * EXCLUDE (has_bus_route, bus_route_count, transit_status) FROM zone_transit_status
