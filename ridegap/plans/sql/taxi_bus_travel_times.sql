-- Mean minutes from the airport by taxi and by bus.
WITH calls AS (
    SELECT * FROM timed_calls JOIN stop_zones USING (gtfs_source, stop_id)
), buses AS (
    SELECT do_location_id, count(*) AS runs, avg(ride) / 60 AS avg_bus_min
    FROM (
        SELECT gtfs_source, trip_id, b.location_id AS do_location_id, min(b.moment - a.moment) AS ride
        FROM calls a JOIN calls b USING (gtfs_source, trip_id)
        WHERE a.location_id = 132 AND b.moment > a.moment
        GROUP BY ALL
    )
    GROUP BY ALL
), taxis AS (
    SELECT do_location_id, count(*) AS taxi_trips, avg(duration_min) AS avg_taxi_min
    FROM valid_trips
    WHERE pu_location_id = 132 AND do_location_id <> 132 AND duration_min BETWEEN 1 AND 180
    GROUP BY ALL
)
SELECT taxis.*, coalesce(runs, 0) AS bus_trips, avg_bus_min, avg_bus_min / avg_taxi_min AS time_ratio
FROM taxis LEFT JOIN buses USING (do_location_id)
