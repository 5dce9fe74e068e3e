-- The control totals of a whole study.
SELECT (SELECT count(*) FROM origin_zone_stats) AS destination_count,
       (SELECT coalesce(sum(trip_count), 0)::BIGINT FROM origin_zone_stats) AS trip_count,
       (SELECT count(*) FROM route_zone_coverage) AS route_count,
       (SELECT count(*) FROM routes_per_zone) AS bus_zone_count,
       (SELECT count(*) FROM station_zone_coverage) AS listed_zone_count,
       (SELECT count(*) FROM station_zone_coverage WHERE has_subway) AS subway_zone_count,
       (SELECT coalesce(sum(station_count), 0)::BIGINT FROM station_zone_coverage) AS station_count,
       (SELECT count(*) FROM zone_polygons) AS polygon_count,
       (SELECT count(*) FROM zone_polygons JOIN origin_zone_stats ON locationid = do_location_id)
           AS matched_polygon_count,
       (SELECT count(*) FROM transit_gap_candidates) AS candidate_count
