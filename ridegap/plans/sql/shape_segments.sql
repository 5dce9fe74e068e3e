-- Consecutive vertices of each shape, from (ax, ay) to (bx, by).
SELECT a.gtfs_source, a.shape_id, a.place, a.x AS ax, a.y AS ay, b.x AS bx, b.y AS "by",
       sqrt(pow(b.x - a.x, 2) + pow(b.y - a.y, 2)) AS length_ft
FROM shape_vertices a
JOIN shape_vertices b ON a.gtfs_source = b.gtfs_source AND a.shape_id = b.shape_id AND a.place + 1 = b.place
