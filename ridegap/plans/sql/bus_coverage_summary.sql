-- Zones, trips and mean fare by bus coverage.
SELECT if(has_bus_route, 'covered', 'uncovered') AS bus_coverage, count(zone) AS zone_count,
       sum(trip_count)::BIGINT AS total_trips, avg(avg_fare) AS avg_fare
FROM zone_transit_status
GROUP BY ALL
