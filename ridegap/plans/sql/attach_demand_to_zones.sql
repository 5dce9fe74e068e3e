-- Polygon centres with their zone's airport trips.
SELECT location_id, objectid, p.zone, x, y, coalesce(d.trip_count, 0) AS trip_count
FROM polygon_centers p LEFT JOIN origin_zone_stats d ON location_id = do_location_id
