-- The texts in the timetables' numeric columns that are finite decimal numbers.
SELECT text, try_cast(trim(text) AS DOUBLE) AS number
FROM (
    SELECT unnest([stop_lon, stop_lat]) AS text FROM gtfs_stops
    UNION SELECT unnest([shape_pt_lon, shape_pt_lat]) FROM gtfs_shapes
    UNION SELECT stop_sequence FROM gtfs_stop_times
)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
