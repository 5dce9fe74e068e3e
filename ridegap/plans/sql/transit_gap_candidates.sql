-- The 15 real gaps with most airport trips.
SELECT row_number() OVER (ORDER BY trip_count DESC, do_location_id) AS demand_rank,
       do_location_id, zone, borough, trip_count, avg_distance_mi, avg_fare, bus_route_count
FROM zone_transit_status ANTI JOIN pseudo_zones ON do_location_id = locationid
WHERE transit_status = 'gap'
QUALIFY demand_rank <= 15
