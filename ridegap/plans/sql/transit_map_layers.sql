-- The features of the full map.
WITH features AS (
    SELECT objectid::VARCHAR AS feature_id, p.zone AS label, coalesce(c.status, 'gap') AS status, location_id,
           trip_count, station_count, geometry, [[[{'x': x, 'y': y}]]] AS center
    FROM zone_polygons p
    JOIN polygon_centers USING (objectid)
    LEFT JOIN covered_zone_status c USING (location_id)
    LEFT JOIN origin_zone_stats ON location_id = do_location_id
)
SELECT 'zone' AS layer, feature_id, label, status, NULL::DOUBLE AS weight, geometry FROM features
UNION ALL SELECT 'demand', feature_id, label, status, 800 * trip_count / max(trip_count) OVER (), center
          FROM features WHERE trip_count > 0
UNION ALL SELECT 'station', feature_id, label, status, 15 * station_count + 20, center
          FROM features WHERE station_count > 0
UNION ALL SELECT 'origin', feature_id, label, status, NULL, center FROM features WHERE location_id = 132
UNION ALL SELECT layer, feature_id, label, NULL, NULL, geometry FROM route_sketch
