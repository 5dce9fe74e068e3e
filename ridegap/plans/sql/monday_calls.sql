-- The calls of trips that run on Mondays.
SELECT * FROM timed_calls
SEMI JOIN (SELECT * FROM gtfs_trips JOIN monday_services USING (gtfs_source, service_id)) USING (gtfs_source, trip_id)
