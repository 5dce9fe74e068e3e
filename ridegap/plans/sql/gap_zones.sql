-- Gaps that have airport trips and a centre.
SELECT location_id, zone, trip_count, x, y
FROM zone_transit_status JOIN zone_centroids ON do_location_id = location_id
WHERE transit_status = 'gap' AND x IS NOT NULL
