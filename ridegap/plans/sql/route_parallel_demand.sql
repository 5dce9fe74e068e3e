-- Taxi trips between different zones of each route.
SELECT gtfs_source, route_id, count(DISTINCT a.location_id) AS zone_count, count(fare_amount) AS trip_count,
       coalesce(sum(fare_amount), 0) AS total_fare, avg(trip_distance) AS avg_distance_mi
FROM route_zone_pairs a
JOIN route_zone_pairs b USING (gtfs_source, route_id)
LEFT JOIN (SELECT * FROM valid_trips WHERE pu_location_id <> do_location_id)
       ON pu_location_id = a.location_id AND do_location_id = b.location_id
GROUP BY ALL
