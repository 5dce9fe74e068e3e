-- Trips, distance and fare per origin and destination.
SELECT pu_location_id, do_location_id, zone, borough, count(*) AS trip_count,
       avg(trip_distance) AS avg_distance_mi, sum(trip_distance) AS total_distance_mi,
       avg(fare_amount) AS avg_fare, sum(fare_amount) AS total_fare,
       list_sort(list(fare_amount))[(count(*) + 1) // 2] AS fare_median
FROM valid_trips LEFT JOIN zone_lookup ON do_location_id = locationid
WHERE pu_location_id IS NOT NULL
GROUP BY ALL
