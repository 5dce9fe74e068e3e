-- Lines and polygons that share a point.
SELECT gtfs_source, shape_id, location_id, objectid FROM edge_contacts
UNION
SELECT gtfs_source, shape_id, location_id, objectid
FROM shape_segments JOIN interior_points ON place = 1 AND ax = x AND ay = y
