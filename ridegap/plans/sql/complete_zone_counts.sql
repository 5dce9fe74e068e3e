-- Stations per listed zone.
SELECT * EXCLUDE (has_subway) FROM station_zone_coverage
