-- The airport routes of each zone.
SELECT location_id, count(*) AS bus_route_count, list_sort(list(DISTINCT route_name)) AS route_names,
       min(headway_min.peak) AS best_peak_headway_min,
       len(list_distinct(flatten(list(map_keys(headway_min.by_hour))))) AS served_hours
FROM origin_route_zones JOIN route_zone_coverage USING (gtfs_source, route_id)
GROUP BY ALL
