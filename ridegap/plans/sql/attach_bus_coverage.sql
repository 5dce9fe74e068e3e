-- Destinations with their airport bus routes.
SELECT * EXCLUDE (has_subway, station_count, transit_status) FROM zone_transit_status
