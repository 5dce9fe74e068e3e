-- The lower median fare per destination.
SELECT do_location_id, fare_median FROM origin_zone_stats
