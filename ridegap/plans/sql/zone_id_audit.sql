-- Every zone id, and how trips, the zone list and the map know it.
SELECT id AS location_id,
       id IN (SELECT locationid FROM zone_lookup) AS listed,
       (SELECT count(*) FROM zone_polygons WHERE locationid = id) AS polygon_count,
       (SELECT count(*) FROM unified_trips WHERE pu_location_id = id) AS pickup_count,
       (SELECT count(*) FROM unified_trips WHERE do_location_id = id) AS dropoff_count,
       EXISTS (
           SELECT 1 FROM zone_lookup l JOIN zone_polygons p USING (locationid)
           WHERE locationid = id AND (l.zone IS DISTINCT FROM p.zone OR l.borough IS DISTINCT FROM p.borough)
       ) AS name_differs
FROM (
    SELECT locationid AS id FROM zone_lookup
    UNION SELECT locationid FROM zone_polygons
    UNION SELECT unnest([pu_location_id, do_location_id]) FROM unified_trips
)
WHERE id IS NOT NULL
