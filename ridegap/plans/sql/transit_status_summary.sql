-- Zones, trips and mean fare per transit class.
SELECT transit_status, count(zone) AS zone_count, sum(trip_count)::BIGINT AS total_trips, avg(avg_fare) AS avg_fare
FROM zone_transit_status
GROUP BY ALL
