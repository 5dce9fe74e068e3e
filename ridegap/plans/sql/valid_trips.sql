-- The trips that count as demand.
SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 / 60 AS duration_min
FROM trip_rows
WHERE verdict = 'valid'
