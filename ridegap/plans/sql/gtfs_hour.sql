-- The hour of day of each call.
SELECT gtfs_source, trip_id, departure_time,
       (try_cast(regexp_extract(departure_time, '^ *([+-]?\d+) *(:|$)', 1) AS HUGEINT) % 24 + 24)::INT % 24
           AS departure_hour
FROM gtfs_stop_times
