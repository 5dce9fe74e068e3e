-- Destinations that are real places.
SELECT * FROM attach_zone_names ANTI JOIN pseudo_zones ON do_location_id = locationid
