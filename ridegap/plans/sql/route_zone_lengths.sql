-- Feet of each route in each zone: segments are cut at every boundary, and each part's midpoint is placed.
WITH cuts AS (
    SELECT gtfs_source, shape_id, place, unnest([0, 1])::DOUBLE AS t FROM shape_segments
    UNION SELECT gtfs_source, shape_id, place, side_a / (side_a - side_b) FROM edge_contacts WHERE side_a <> side_b
), parts AS (
    SELECT gtfs_source, shape_id, place, t, (u - t) * length_ft AS feet,
           ax + (bx - ax) * (t + u) / 2 AS x, ay + ("by" - ay) * (t + u) / 2 AS y
    FROM (SELECT *, lead(t) OVER (PARTITION BY gtfs_source, shape_id, place ORDER BY t) AS u FROM cuts)
    JOIN shape_segments USING (gtfs_source, shape_id, place)
), placed AS (
    SELECT DISTINCT gtfs_source, shape_id, place, t, feet, location_id
    FROM parts JOIN polygon_edges ON x BETWEEN least(x1, x2) AND greatest(x1, x2)
    GROUP BY gtfs_source, shape_id, place, t, feet, location_id, objectid, piece
    HAVING count(*) FILTER ((x1 > x) <> (x2 > x) AND y < y1 + (y2 - y1) * (x - x1) / (x2 - x1)) % 2 = 1
        OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
), totals AS (
    SELECT gtfs_source, route_id, sum(feet) AS length_ft, location_id
    FROM placed JOIN shape_owner USING (gtfs_source, shape_id)
    GROUP BY ALL
)
SELECT gtfs_source, route_id, location_id, length_ft, length_ft / total_length_ft AS length_share
FROM totals JOIN route_geometries USING (gtfs_source, route_id)
WHERE length_ft >= 1
