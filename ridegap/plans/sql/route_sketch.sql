-- A line through the polygon centres of each airport route.
SELECT 'route' AS layer, gtfs_source || '::' || route_id AS feature_id, route_name AS label,
       [[list({'x': x, 'y': y} ORDER BY location_id, objectid)]] AS geometry
FROM route_zone_coverage JOIN origin_route_zones USING (gtfs_source, route_id) JOIN polygon_centers USING (location_id)
GROUP BY gtfs_source, route_id, route_name
HAVING count(*) >= 2
