-- The zones with an airport bus or a station. All others are gaps.
SELECT location_id, bus_route_count, station_count,
       CASE WHEN station_count IS NULL THEN 'bus_only' WHEN bus_route_count IS NULL THEN 'subway_only'
            ELSE 'bus_and_subway' END AS status
FROM routes_per_zone FULL JOIN (SELECT * FROM station_zone_coverage WHERE has_subway) USING (location_id)
