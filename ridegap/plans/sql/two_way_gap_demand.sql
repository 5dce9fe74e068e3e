-- Trips between the airport and each gap, in both directions.
SELECT location_id, zone, count(*) FILTER (pu_location_id = 132) AS outbound_trips,
       count(*) FILTER (do_location_id = 132) AS inbound_trips, count(*) AS total_trips, sum(fare_amount) AS total_fare,
       row_number() OVER (ORDER BY count(*) DESC, location_id) AS demand_rank
FROM (
    SELECT *, pu_location_id + do_location_id - 132 AS location_id
    FROM valid_trips
    WHERE 132 IN (pu_location_id, do_location_id)
)
ANTI JOIN covered_zone_status USING (location_id)
LEFT JOIN zone_lookup ON location_id = locationid
WHERE location_id <> 132 AND location_id NOT IN (SELECT locationid FROM pseudo_zones)
GROUP BY location_id, zone
