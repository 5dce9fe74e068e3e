-- The nearest station within a quarter of a mile of each bus stop.
SELECT DISTINCT ON (b.gtfs_source, b.stop_id)
       b.gtfs_source, b.stop_id, s.gtfs_source AS station_source, s.stop_id AS station_id,
       sqrt(pow(s.x - b.x, 2) + pow(s.y - b.y, 2)) AS distance_ft
FROM (SELECT * FROM stop_points SEMI JOIN gtfs_stop_times USING (gtfs_source, stop_id)) b
LEFT JOIN (SELECT * FROM stop_points WHERE location_type = '1') s ON sqrt(pow(s.x - b.x, 2) + pow(s.y - b.y, 2)) <= 1320
WHERE b.location_type IS DISTINCT FROM '1'
ORDER BY distance_ft, station_source, station_id
