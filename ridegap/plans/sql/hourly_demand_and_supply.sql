-- Working-day taxi trips and airport bus departures per zone and hour.
WITH taxis AS (
    SELECT do_location_id AS location_id, hour(pickup_datetime)::INT AS hour_of_day, count(*) AS rides
    FROM valid_trips
    WHERE pu_location_id = 132 AND isodow(pickup_datetime) <= 5
    GROUP BY ALL
), buses AS (
    SELECT location_id, departure_hour AS hour_of_day, sum(departure_count)::BIGINT AS departures
    FROM origin_route_zones
    JOIN route_period_headways USING (gtfs_source, route_id)
    JOIN route_hourly_headways USING (gtfs_source, route_id, direction_id)
    WHERE is_representative
    GROUP BY ALL
)
SELECT location_id, hour_of_day, coalesce(rides, 0) AS taxi_trips, coalesce(departures, 0) AS bus_departures,
       60 / departures AS combined_headway_min
FROM taxis FULL JOIN buses USING (location_id, hour_of_day)
