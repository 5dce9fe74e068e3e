-- Every real gap with its rank.
SELECT *, row_number() OVER (ORDER BY trip_count DESC, do_location_id) AS demand_rank
FROM filter_transit_gap ANTI JOIN pseudo_zones ON do_location_id = locationid
