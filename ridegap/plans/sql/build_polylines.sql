-- Shapes of two or more vertices as lines.
SELECT gtfs_source, shape_id, count(*) AS vertex_count, sum(length_ft) AS length_ft,
       list({'x': x, 'y': y} ORDER BY place) AS line
FROM shape_vertices LEFT JOIN shape_segments USING (gtfs_source, shape_id, place)
GROUP BY ALL
HAVING count(*) >= 2
