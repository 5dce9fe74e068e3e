-- The polygons whose interior holds each stop and each line's first vertex, by a ray towards the north.
WITH points AS (
    SELECT x, y FROM stop_points UNION SELECT x, y FROM shape_vertices WHERE place = 1
), pieces AS (
    SELECT x, y, objectid, location_id, piece,
           count(*) FILTER ((x1 > x) <> (x2 > x) AND y < y1 + (y2 - y1) * (x - x1) / (x2 - x1)) % 2 = 1 AS inside,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
               AS on_ring
    FROM points JOIN polygon_edges ON x BETWEEN least(x1, x2) AND greatest(x1, x2)
    GROUP BY ALL
)
SELECT x, y, objectid, location_id FROM pieces GROUP BY ALL HAVING bool_or(inside) AND NOT bool_or(on_ring)
