-- The features of the bus-only map.
SELECT * REPLACE (CASE WHEN status LIKE 'bus%' THEN 'covered' WHEN status IS NOT NULL THEN 'uncovered' END AS status)
FROM transit_map_layers
WHERE layer <> 'station'
