-- One document per airport route.
SELECT route_id, coalesce(nullif(route_short_name, ''), route_id) AS route_name,
       coalesce(r.route_long_name, '') AS route_long_name, coalesce(r.agency, '') AS agency,
       gtfs_source, covered_zones, headway_min
FROM nest_zones
SEMI JOIN origin_route_zones USING (gtfs_source, route_id)
LEFT JOIN attach_agency r USING (gtfs_source, route_id)
LEFT JOIN nest_headway USING (gtfs_source, route_id)
