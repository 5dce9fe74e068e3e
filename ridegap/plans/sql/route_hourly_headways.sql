-- Minutes between departures in each hour.
SELECT *, round_even(600 / departure_count, 0) / 10 AS headway_min FROM weekday_trips WHERE departure_hour IS NOT NULL
