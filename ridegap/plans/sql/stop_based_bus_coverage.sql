-- Airport routes that pass through each zone, and those that stop in it.
WITH stopping AS (
    SELECT DISTINCT gtfs_source, route_id, location_id, true AS stops
    FROM gtfs_trips
    SEMI JOIN origin_route_zones USING (gtfs_source, route_id)
    JOIN gtfs_stop_times USING (gtfs_source, trip_id)
    JOIN stop_zones USING (gtfs_source, stop_id)
)
SELECT location_id, count(passes) AS passing_routes, count(stops) AS stopping_routes,
       count(*) FILTER (stops IS NULL) AS nonstop_routes
FROM (SELECT *, true AS passes FROM origin_route_zones) FULL JOIN stopping USING (gtfs_source, route_id, location_id)
GROUP BY ALL
