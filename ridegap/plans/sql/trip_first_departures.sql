-- The first departure of each trip, and its hour.
SELECT *, (try_cast(regexp_extract(first_departure, '^ *([+-]?\d+) *(:|$)', 1) AS HUGEINT) % 24 + 24)::INT % 24
              AS departure_hour
FROM (
    SELECT gtfs_source, trip_id,
           first(departure_time ORDER BY number NULLS LAST, departure_time) FILTER (departure_time <> '')
               AS first_departure
    FROM gtfs_stop_times LEFT JOIN decimal_numbers ON stop_sequence = text
    GROUP BY ALL
)
