-- Station rows with the polygons that hold them.
SELECT gtfs_source, stop_id, location_id, objectid FROM make_points JOIN interior_points USING (x, y)
