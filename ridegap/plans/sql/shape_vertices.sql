-- Shape rows that are vertices, numbered along their shape.
SELECT gtfs_source, shape_id, x, y,
       row_number() OVER (PARTITION BY gtfs_source, shape_id ORDER BY trim(shape_pt_sequence)::HUGEINT, lon, lat)
           AS place
FROM gtfs_shapes JOIN plane_positions ON shape_pt_lon = lon_text AND shape_pt_lat = lat_text
WHERE regexp_full_match(shape_pt_sequence, ' *\d+ *')
