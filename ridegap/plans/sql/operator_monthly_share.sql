-- Each operator's share of the airport's trips per month.
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, service_type, operator, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share,
       avg(fare_amount) AS avg_fare, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM valid_trips
WHERE pu_location_id = 132 AND pickup_datetime IS NOT NULL
GROUP BY pickup_month, service_type, operator
