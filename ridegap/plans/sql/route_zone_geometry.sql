-- Airport routes with the polygon centres of their zones.
SELECT gtfs_source, route_id, location_id, objectid, x, y
FROM origin_route_zones JOIN polygon_centers USING (location_id)
