-- Call sequences as numbers.
SELECT gtfs_source, trip_id, stop_sequence, number AS sequence
FROM gtfs_stop_times LEFT JOIN decimal_numbers ON stop_sequence = text
