-- Complete rows with a positive distance and fare.
SELECT * FROM drop_incomplete WHERE trip_distance > 0 AND fare_amount > 0
