-- Riders between the airport and each gap, seated one by one in buses of 40 that wait 30 minutes at most.
WITH RECURSIVE riders AS (
    SELECT pu_location_id, do_location_id, pickup_datetime, fare_amount,
           row_number() OVER (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_datetime, fare_amount) AS n
    FROM valid_trips
    WHERE pickup_datetime IS NOT NULL AND 132 IN (pu_location_id, do_location_id)
      AND if(pu_location_id = 132, do_location_id, pu_location_id) IN (SELECT location_id FROM two_way_gap_demand)
), openers AS (
    SELECT *, least(n + 39, max(n) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_datetime
                                         RANGE BETWEEN CURRENT ROW AND INTERVAL 30 MINUTE FOLLOWING)) AS last_n
    FROM riders
), buses AS (
    SELECT *, 1::BIGINT AS bus_no FROM openers WHERE n = 1
    UNION ALL
    SELECT openers.*, bus_no + 1
    FROM openers JOIN buses USING (pu_location_id, do_location_id)
    WHERE openers.n = buses.last_n + 1
), loads AS (
    SELECT pu_location_id, do_location_id, bus_no, count(*) AS rider_count, sum(riders.fare_amount) AS total_fare,
           list(riders.pickup_datetime) AS pickups,
           if(count(*) = 40, max(riders.pickup_datetime), min(riders.pickup_datetime) + INTERVAL 30 MINUTE) AS leaves
    FROM buses JOIN riders USING (pu_location_id, do_location_id)
    WHERE riders.n BETWEEN buses.n AND last_n
    GROUP BY ALL
)
SELECT pu_location_id, do_location_id, bus_no, leaves AS departure_time, rider_count,
       list_avg([date_diff('microsecond', pickup, leaves) FOR pickup IN pickups]) / 6e7 AS avg_wait_min, total_fare
FROM loads
