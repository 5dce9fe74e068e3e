-- Destinations without an airport bus.
SELECT * FROM attach_zone_names ANTI JOIN routes_per_zone ON do_location_id = location_id
