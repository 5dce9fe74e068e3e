-- Namespaced trip ids beside their parts.
SELECT gtfs_source || '::' || t.trip_id AS trip_id, gtfs_source, t.trip_id AS bare_id FROM gtfs_trips t
