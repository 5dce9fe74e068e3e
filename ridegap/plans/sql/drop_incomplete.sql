-- Rows with a destination, a distance and a fare.
SELECT * FROM unified_trips WHERE do_location_id IS NOT NULL AND NOT isnan(trip_distance) AND NOT isnan(fare_amount)
