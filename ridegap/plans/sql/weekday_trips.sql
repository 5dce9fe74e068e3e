-- Departures per route, direction and hour: those of Monday services, or all where there are none.
SELECT gtfs_source, route_id, direction_id, departure_hour, count(*) AS departure_count
FROM (
    SELECT t.*
    FROM attach_departure t LEFT JOIN monday_services m USING (gtfs_source, service_id)
    QUALIFY m.service_id IS NOT NULL OR count(m.service_id) OVER (PARTITION BY gtfs_source, route_id, direction_id) = 0
)
GROUP BY ALL
