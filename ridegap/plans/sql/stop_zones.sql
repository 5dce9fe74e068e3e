-- The zone of each stop.
SELECT DISTINCT gtfs_source, stop_id, location_id, location_type FROM stop_points JOIN interior_points USING (x, y)
