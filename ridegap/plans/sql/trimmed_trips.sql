-- Valid trips within the bounds of their origin and service.
SELECT service_type, operator, pickup_datetime, pu_location_id, do_location_id, trip_distance, fare_amount
FROM valid_trips JOIN quantile_bounds USING (pu_location_id, service_type)
WHERE trip_distance BETWEEN distance_low AND distance_high AND fare_amount BETWEEN fare_low AND fare_high
