-- The first moment at which each zone can be reached from the airport after 08:00 on a Monday.
WITH RECURSIVE calls AS (
    SELECT DISTINCT gtfs_source, trip_id, location_id, moment
    FROM monday_calls JOIN stop_zones USING (gtfs_source, stop_id)
), reached AS (
    SELECT 132::BIGINT AS id, 28800::BIGINT AS arrival
    UNION
    SELECT b.location_id, min(b.moment)
    FROM reached
    JOIN calls a ON a.location_id = id AND a.moment >= arrival
    JOIN calls b ON b.gtfs_source = a.gtfs_source AND b.trip_id = a.trip_id AND b.moment > a.moment
    GROUP BY b.location_id
)
SELECT id AS location_id, min(arrival) AS arrival_second, (min(arrival) - 28800) / 60 AS travel_min
FROM reached
GROUP BY id
