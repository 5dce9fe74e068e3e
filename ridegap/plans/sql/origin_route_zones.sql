-- The zones of the routes that meet the airport.
SELECT gtfs_source, route_id, location_id
FROM route_zone_pairs
QUALIFY bool_or(location_id = 132) OVER (PARTITION BY gtfs_source, route_id)
