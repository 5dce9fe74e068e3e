-- Whether all texts in each numeric column of shapes and stations are finite decimal numbers.
WITH texts AS (
    UNPIVOT (SELECT shape_pt_sequence, shape_pt_lon, shape_pt_lat FROM gtfs_shapes) ON COLUMNS(*)
    UNION ALL UNPIVOT (SELECT stop_lon, stop_lat FROM gtfs_stops WHERE location_type = '1') ON COLUMNS(*)
), names AS (
    SELECT unnest(['shape_pt_sequence', 'shape_pt_lon', 'shape_pt_lat', 'stop_lon', 'stop_lat']) AS name
)
SELECT name AS column_name, count(value) AS value_count,
       coalesce(bool_and(regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                         AND isfinite(try_cast(trim(value) AS DOUBLE))), true) AS passes
FROM names LEFT JOIN texts USING (name)
GROUP BY name
