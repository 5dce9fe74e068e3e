-- The bounds of a 1 percent cut per origin and service.
SELECT pu_location_id, service_type,
       distances[(n + 99) // 100] AS distance_low, distances[(99 * n + 99) // 100] AS distance_high,
       fares[(n + 99) // 100] AS fare_low, fares[(99 * n + 99) // 100] AS fare_high
FROM (
    SELECT pu_location_id, service_type, count(*) AS n,
           list_sort(list(trip_distance)) AS distances, list_sort(list(fare_amount)) AS fares
    FROM valid_trips
    WHERE pu_location_id IS NOT NULL
    GROUP BY ALL
)
