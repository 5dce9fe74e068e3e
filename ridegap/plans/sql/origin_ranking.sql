-- Pickup zones ranked by trips.
SELECT pu_location_id, zone, row_number() OVER (ORDER BY trips DESC, pu_location_id) AS demand_rank,
       trips AS trip_count, trips / sum(trips) OVER () AS trip_share, destination_count, top_destination_id, total_fare
FROM (
    SELECT pu_location_id, sum(trip_count)::BIGINT AS trips, count(*) AS destination_count,
           first(do_location_id ORDER BY trip_count DESC, do_location_id) AS top_destination_id,
           sum(total_fare) AS total_fare
    FROM od_zone_stats
    GROUP BY ALL
) LEFT JOIN zone_lookup ON pu_location_id = locationid
