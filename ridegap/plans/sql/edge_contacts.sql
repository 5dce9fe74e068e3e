-- Segments and polygon edges that share a point. The sides say where each end lies from the other's line.
SELECT *,
       (x2 - x1) * (ay - y1) - (y2 - y1) * (ax - x1) AS side_a,
       (x2 - x1) * ("by" - y1) - (y2 - y1) * (bx - x1) AS side_b,
       (bx - ax) * (y1 - ay) - ("by" - ay) * (x1 - ax) AS side_1,
       (bx - ax) * (y2 - ay) - ("by" - ay) * (x2 - ax) AS side_2
FROM shape_segments JOIN polygon_edges
  ON least(ax, bx) <= greatest(x1, x2) AND greatest(ax, bx) >= least(x1, x2)
 AND least(ay, "by") <= greatest(y1, y2) AND greatest(ay, "by") >= least(y1, y2)
WHERE sign(side_a) * sign(side_b) <= 0 AND sign(side_1) * sign(side_2) <= 0
