-- Stops joined by shared trips and by walks of 150 feet at most.
WITH RECURSIVE nodes AS (
    SELECT gtfs_source, stop_id, x, y, row_number() OVER (ORDER BY gtfs_source, stop_id) AS node
    FROM stop_points SEMI JOIN gtfs_stop_times USING (gtfs_source, stop_id)
), visits AS (
    SELECT DISTINCT gtfs_source, trip_id, node FROM gtfs_stop_times JOIN nodes USING (gtfs_source, stop_id)
), links AS (
    SELECT a.node AS source, b.node AS target FROM visits a JOIN visits b USING (gtfs_source, trip_id)
    UNION
    SELECT a.node, b.node FROM nodes a JOIN nodes b ON sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) <= 150
), heard AS (
    SELECT node, node AS label FROM nodes
    UNION
    SELECT target, min(label) FROM heard JOIN links ON node = source GROUP BY target
)
SELECT n.gtfs_source, n.stop_id, lowest.gtfs_source AS network_source, lowest.stop_id AS network_stop_id,
       count(*) OVER network AS network_size, count(z.stop_id) OVER network > 0 AS reaches_origin
FROM nodes n
JOIN (SELECT node, min(label) AS label FROM heard GROUP BY node) USING (node)
JOIN nodes lowest ON lowest.node = label
LEFT JOIN stop_zones z ON z.gtfs_source = n.gtfs_source AND z.stop_id = n.stop_id AND z.location_id = 132
WINDOW network AS (PARTITION BY label)
