-- Rows with an id that leads nowhere or a malformed number, per feed and problem.
SELECT gtfs_source, problem, count(*) AS row_count
FROM (
    SELECT gtfs_source, 'unknown_route' AS problem FROM gtfs_trips ANTI JOIN gtfs_routes USING (gtfs_source, route_id)
    UNION ALL SELECT gtfs_source, 'unknown_service'
              FROM gtfs_trips ANTI JOIN gtfs_calendar USING (gtfs_source, service_id)
    UNION ALL SELECT gtfs_source, 'unknown_shape' FROM gtfs_trips ANTI JOIN gtfs_shapes USING (gtfs_source, shape_id)
    UNION ALL SELECT gtfs_source, 'no_stop_times' FROM gtfs_trips ANTI JOIN gtfs_stop_times USING (gtfs_source, trip_id)
    UNION ALL SELECT gtfs_source, 'unknown_trip' FROM gtfs_stop_times ANTI JOIN gtfs_trips USING (gtfs_source, trip_id)
    UNION ALL SELECT gtfs_source, 'unknown_stop' FROM gtfs_stop_times ANTI JOIN gtfs_stops USING (gtfs_source, stop_id)
    UNION ALL SELECT gtfs_source, 'bad_sequence' FROM gtfs_stop_times ANTI JOIN decimal_numbers ON stop_sequence = text
    UNION ALL SELECT gtfs_source, 'bad_vertex'
              FROM (SELECT gtfs_source FROM gtfs_shapes EXCEPT ALL SELECT gtfs_source FROM shape_vertices)
    UNION ALL SELECT gtfs_source, 'bad_position'
              FROM (SELECT gtfs_source FROM gtfs_stops EXCEPT ALL SELECT gtfs_source FROM placed_stop_rows)
)
GROUP BY ALL
