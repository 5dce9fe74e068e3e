-- The edges of every ring. Ring 1 of a piece is its shell.
WITH pieces AS (
    SELECT objectid, locationid AS location_id, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS piece
    FROM zone_polygons
), paths AS (
    SELECT objectid, location_id, piece, unnest(rings) AS path, generate_subscripts(rings, 1) AS ring FROM pieces
)
SELECT objectid, location_id, piece, ring, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM (SELECT * EXCLUDE (path), unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM paths)
