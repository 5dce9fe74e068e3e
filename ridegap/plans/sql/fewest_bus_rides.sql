-- The fewest buses from the airport to each listed zone. No shortest chain has more rides than there are polygons.
WITH RECURSIVE reached AS (
    SELECT 132::BIGINT AS id, 0::BIGINT AS rides
    UNION
    SELECT to_location_id, rides + 1 FROM reached JOIN direct_bus_links ON id = from_location_id
    WHERE rides < (SELECT count(*) FROM zone_polygons)
)
SELECT locationid AS location_id, l.zone, (SELECT min(rides) FROM reached WHERE id = locationid) AS ride_count,
       coalesce(trip_count, 0) AS taxi_trips
FROM zone_lookup l LEFT JOIN origin_zone_stats ON locationid = do_location_id
