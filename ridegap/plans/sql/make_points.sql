-- Station rows as points.
SELECT * FROM placed_stop_rows WHERE location_type = '1'
