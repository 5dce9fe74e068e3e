-- Airport routes per zone.
SELECT location_id, count(*) AS bus_route_count FROM origin_route_zones GROUP BY ALL
