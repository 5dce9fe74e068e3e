-- Routes that have a trip, with their names.
SELECT DISTINCT gtfs_source, route_id, coalesce(nullif(route_short_name, ''), route_id) AS route_name,
       coalesce(r.route_long_name, '') AS route_long_name
FROM gtfs_trips LEFT JOIN gtfs_routes r USING (gtfs_source, route_id)
WHERE route_id IS NOT NULL
