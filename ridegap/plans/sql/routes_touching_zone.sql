-- Airport routes with the ids of their zones.
SELECT gtfs_source, route_id, list(location_id ORDER BY location_id) AS location_ids
FROM origin_route_zones
GROUP BY ALL
