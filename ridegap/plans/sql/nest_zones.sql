-- Each route's zones, named as on the map.
SELECT gtfs_source, route_id,
       list({'location_id': location_id, 'zone': zone, 'borough': borough}
            ORDER BY location_id, zone NULLS FIRST, borough NULLS FIRST) AS covered_zones
FROM (
    SELECT DISTINCT gtfs_source, route_id, location_id, zone, borough
    FROM join_lines_zones JOIN shape_owner USING (gtfs_source, shape_id) JOIN zone_polygons USING (objectid)
    WHERE route_id IS NOT NULL
)
GROUP BY ALL
