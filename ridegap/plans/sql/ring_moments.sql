-- Each ring's area and first moments by the shoelace formula, negative for holes.
WITH shifted AS (
    SELECT *, min(x1) OVER whole AS x0, min(y1) OVER whole AS y0
    FROM polygon_edges
    WINDOW whole AS (PARTITION BY objectid, piece, ring)
), sums AS (
    SELECT objectid, location_id, piece, ring, sum(wedge) AS signed_area,
           sum((x0 + x1 + x2) / 3 * wedge) AS signed_x, sum((y0 + y1 + y2) / 3 * wedge) AS signed_y
    FROM (SELECT *, ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS wedge FROM shifted)
    GROUP BY ALL
)
SELECT objectid, location_id, ring, sign(signed_area) * if(ring = 1, 1, -1) AS sense,
       sense * signed_area AS area, sense * signed_x AS moment_x, sense * signed_y AS moment_y
FROM sums
