-- The size of each demand bubble.
SELECT objectid, trip_count, 800 * trip_count / max(trip_count) OVER () AS weight
FROM attach_demand_to_zones
WHERE trip_count > 0
