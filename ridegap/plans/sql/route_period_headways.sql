-- Peak and off-peak headways, and each route's representative direction.
SELECT gtfs_source, route_id, direction_id,
       peak_trips, peak_hours, round_even(600 * nullif(peak_hours, 0) / peak_trips, 0) / 10 AS peak,
       offpeak_trips, offpeak_hours, round_even(600 * nullif(offpeak_hours, 0) / offpeak_trips, 0) / 10 AS offpeak,
       row_number() OVER (PARTITION BY gtfs_source, route_id ORDER BY direction_id <> '0', direction_id) = 1
           AS is_representative
FROM (
    SELECT gtfs_source, route_id, direction_id,
           sum(if(period = 'peak', departure_count, 0))::BIGINT AS peak_trips,
           count(departure_hour) FILTER (period = 'peak') AS peak_hours,
           sum(if(period = 'offpeak', departure_count, 0))::BIGINT AS offpeak_trips,
           count(departure_hour) FILTER (period = 'offpeak') AS offpeak_hours
    FROM split_service_hours
    GROUP BY ALL
    HAVING count(departure_hour) > 0
)
