-- The station nearest to each zone's centre, and the number within half a mile.
SELECT location_id, nearest.gtfs_source AS station_source, nearest.stop_id AS station_id, nearest.feet AS distance_ft,
       stations_in_reach
FROM (
    SELECT location_id,
           (SELECT min({'feet': sqrt(pow(s.x - z.x, 2) + pow(s.y - z.y, 2)),
                        'gtfs_source': gtfs_source, 'stop_id': stop_id})
            FROM stop_points s WHERE location_type = '1') AS nearest,
           (SELECT count(*) FROM stop_points s
            WHERE location_type = '1' AND sqrt(pow(s.x - z.x, 2) + pow(s.y - z.y, 2)) <= 2640) AS stations_in_reach
    FROM zone_centroids z
    WHERE x IS NOT NULL
)
