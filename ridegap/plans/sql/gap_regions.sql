-- Gaps joined by shared edges.
WITH RECURSIVE borders AS (
    SELECT location_id, list_sort([[x1, y1], [x2, y2]]) AS border
    FROM polygon_edges SEMI JOIN gap_zones USING (location_id)
    WHERE x1 <> x2 OR y1 <> y2
), neighbours AS (
    SELECT DISTINCT a.location_id AS source, b.location_id AS target FROM borders a JOIN borders b USING (border)
), joined AS (
    SELECT location_id, location_id AS other FROM gap_zones
    UNION
    SELECT location_id, target FROM joined JOIN neighbours ON other = source
)
SELECT region_id, list(location_id ORDER BY location_id) AS location_ids, count(*) AS zone_count,
       sum(trip_count)::BIGINT AS total_trips
FROM gap_zones JOIN (SELECT location_id, min(other) AS region_id FROM joined GROUP BY ALL) USING (location_id)
GROUP BY ALL
