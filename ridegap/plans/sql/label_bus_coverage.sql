-- Destinations labelled by bus coverage.
SELECT * EXCLUDE (has_bus_route, bus_route_count), if(has_bus_route, 'covered', 'uncovered') AS bus_coverage
FROM attach_bus_coverage
