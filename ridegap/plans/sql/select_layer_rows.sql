-- The map's markers.
SELECT * FROM transit_map_layers WHERE layer IN ('demand', 'origin', 'station')
