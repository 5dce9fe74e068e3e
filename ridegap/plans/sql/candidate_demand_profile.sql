-- Trips to each candidate in every hour of the week.
WITH slots AS (
    SELECT do_location_id, (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS pickup_hour
    FROM (SELECT do_location_id, unnest(range(168)) AS slot FROM transit_gap_candidates)
), rides AS (
    SELECT do_location_id, isodow(pickup_datetime) AS day_of_week, hour(pickup_datetime) AS pickup_hour, fare_amount
    FROM valid_trips
    WHERE pu_location_id = 132
)
SELECT do_location_id, day_of_week, pickup_hour, count(fare_amount) AS trip_count,
       count(fare_amount) / nullif(sum(count(fare_amount)) OVER (PARTITION BY do_location_id), 0) AS trip_share
FROM slots LEFT JOIN rides USING (do_location_id, day_of_week, pickup_hour)
GROUP BY do_location_id, day_of_week, pickup_hour
