-- The airport's destinations with their coverage and class.
SELECT do_location_id, zone, borough, trip_count, avg_distance_mi, avg_fare,
       c.bus_route_count IS NOT NULL AS has_bus_route, coalesce(c.bus_route_count, 0) AS bus_route_count,
       c.station_count IS NOT NULL AS has_subway, coalesce(c.station_count, 0) AS station_count,
       coalesce(status, 'gap') AS transit_status
FROM origin_zone_stats LEFT JOIN covered_zone_status c ON do_location_id = location_id
