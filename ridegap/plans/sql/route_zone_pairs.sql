-- The zones that each route meets.
SELECT gtfs_source, route_id, location_id, count(DISTINCT shape_id) AS shape_count
FROM join_lines_zones JOIN shape_owner USING (gtfs_source, shape_id)
WHERE route_id IS NOT NULL
GROUP BY ALL
