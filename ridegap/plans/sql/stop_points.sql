-- Each stop with usable coordinates, once.
SELECT DISTINCT * FROM placed_stop_rows
