-- The centre of each polygon.
SELECT objectid, location_id, zone, sum(moment_x) / nullif(sum(area), 0) AS x, sum(moment_y) / nullif(sum(area), 0) AS y
FROM ring_moments JOIN zone_polygons USING (objectid)
GROUP BY ALL
