-- Stations per listed zone.
SELECT locationid AS location_id, zone, borough, s.station_count IS NOT NULL AS has_subway,
       coalesce(s.station_count, 0) AS station_count
FROM zone_lookup LEFT JOIN station_counts s ON locationid = s.location_id
