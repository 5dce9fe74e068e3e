-- The direction that stands for each route.
SELECT gtfs_source, route_id, direction_id FROM route_period_headways WHERE is_representative
