-- Lines with the route that owns them.
SELECT gtfs_source, shape_id, route_id, direction_id, vertex_count, length_ft, line
FROM build_polylines LEFT JOIN shape_owner USING (gtfs_source, shape_id)
