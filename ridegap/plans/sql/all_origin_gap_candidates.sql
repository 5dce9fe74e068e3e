-- The 15 busiest gaps of every origin on the map.
SELECT pu_location_id,
       row_number() OVER (PARTITION BY pu_location_id ORDER BY trip_count DESC, do_location_id) AS demand_rank,
       do_location_id, zone, borough, trip_count, avg_fare
FROM od_zone_stats
ANTI JOIN direct_bus_links ON pu_location_id = from_location_id AND do_location_id = to_location_id
WHERE pu_location_id IN (SELECT locationid FROM zone_polygons)
  AND do_location_id NOT IN (SELECT location_id FROM station_zone_coverage WHERE has_subway)
  AND do_location_id NOT IN (SELECT locationid FROM pseudo_zones)
QUALIFY demand_rank <= 15
