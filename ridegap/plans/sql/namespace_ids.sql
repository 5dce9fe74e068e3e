-- Scheduled trips with the feed before their ids.
SELECT * REPLACE (gtfs_source || '::' || trip_id AS trip_id, gtfs_source || '::' || route_id AS route_id,
                  gtfs_source || '::' || shape_id AS shape_id)
FROM gtfs_trips
