-- Stop rows with usable coordinates, repeats included.
SELECT gtfs_source, stop_id, stop_name, location_type, x, y
FROM gtfs_stops JOIN plane_positions ON stop_lon = lon_text AND stop_lat = lat_text
