-- The area and centre of each zone.
SELECT location_id, count(DISTINCT objectid) AS polygon_count, count(*) FILTER (ring = 1) AS piece_count,
       sum(area) AS area_sq_ft, sum(moment_x) / nullif(sum(area), 0) AS x, sum(moment_y) / nullif(sum(area), 0) AS y
FROM ring_moments
GROUP BY ALL
