-- All lines of each route, and their extent.
SELECT gtfs_source, route_id, count(*) AS shape_count, sum(length_ft) AS total_length_ft,
       min(list_min([v.x FOR v IN line])) AS min_x, min(list_min([v.y FOR v IN line])) AS min_y,
       max(list_max([v.x FOR v IN line])) AS max_x, max(list_max([v.y FOR v IN line])) AS max_y,
       list(line ORDER BY shape_id) AS lines
FROM shape_lines
WHERE route_id IS NOT NULL
GROUP BY ALL
