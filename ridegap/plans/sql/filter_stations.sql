-- Stop rows that are stations.
SELECT * FROM gtfs_stops WHERE location_type = '1'
