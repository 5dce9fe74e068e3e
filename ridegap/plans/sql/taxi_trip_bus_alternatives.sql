-- Each timed ride against every direct bus run of its day and the days around it.
WITH calls AS (
    SELECT * FROM timed_calls JOIN stop_zones USING (gtfs_source, stop_id)
), legs AS (
    SELECT DISTINCT gtfs_source, service_id, a.location_id AS pu_location_id, b.location_id AS do_location_id,
           a.moment AS boards, b.moment AS arrives
    FROM calls a JOIN calls b USING (gtfs_source, trip_id) JOIN gtfs_trips USING (gtfs_source, trip_id)
    WHERE b.moment > a.moment
), rides AS (
    SELECT pu_location_id, do_location_id, pickup_datetime, dropoff_datetime
    FROM valid_trips
    WHERE pu_location_id <> do_location_id AND duration_min BETWEEN 1 AND 180
), offers AS (
    SELECT *, (pickup_datetime + to_seconds(1800 - boards))::DATE AS service_date
    FROM (SELECT DISTINCT * EXCLUDE (dropoff_datetime) FROM rides) JOIN legs USING (pu_location_id, do_location_id)
), taken AS (
    SELECT pu_location_id, do_location_id, pickup_datetime,
           min({arrival: service_date + to_seconds(arrives), boarding: service_date + to_seconds(boards)}) AS bus
    FROM offers JOIN gtfs_calendar USING (gtfs_source, service_id)
    WHERE service_date + to_seconds(boards) >= pickup_datetime
      AND regexp_full_match(start_date, '\d{8}') AND regexp_full_match(end_date, '\d{8}')
      AND service_date BETWEEN try_strptime(start_date, '%Y%m%d') AND try_strptime(end_date, '%Y%m%d')
      AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = '1'
    GROUP BY ALL
)
SELECT pu_location_id, do_location_id, count(*) AS taxi_trips, count(bus) AS matched_trips,
       count(*) FILTER (bus.arrival < dropoff_datetime) AS faster_trips,
       avg(date_diff('microsecond', pickup_datetime, bus.boarding)) / 6e7 AS avg_wait_min,
       avg(date_diff('microsecond', bus.boarding, bus.arrival)) / 6e7 AS avg_bus_min
FROM rides LEFT JOIN taken USING (pu_location_id, do_location_id, pickup_datetime)
GROUP BY ALL
