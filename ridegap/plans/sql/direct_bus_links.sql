-- Ordered pairs of zones that one route joins.
SELECT a.location_id AS from_location_id, b.location_id AS to_location_id, count(*) AS route_count,
       count(DISTINCT gtfs_source) AS feed_count, min(headway_min.peak) AS best_peak_headway_min
FROM route_zone_pairs a
JOIN route_zone_pairs b USING (gtfs_source, route_id)
LEFT JOIN nest_headway USING (gtfs_source, route_id)
GROUP BY ALL
