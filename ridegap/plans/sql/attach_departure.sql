-- Trips with a route, a direction and stop times.
SELECT gtfs_source, trip_id, route_id, service_id, direction AS direction_id, departure_hour
FROM (
    SELECT *, if(count(direction_id) OVER (PARTITION BY gtfs_source) = 0, '0', direction_id) AS direction
    FROM gtfs_trips
)
JOIN trip_first_departures USING (gtfs_source, trip_id)
WHERE route_id IS NOT NULL AND direction IS NOT NULL
