-- The route and direction of each shape's lowest trip id.
SELECT DISTINCT ON (gtfs_source, shape_id) gtfs_source, shape_id, route_id, direction_id
FROM gtfs_trips
WHERE shape_id IS NOT NULL
ORDER BY trip_id
