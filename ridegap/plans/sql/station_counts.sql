-- Station rows per zone of the map.
SELECT location_id, count(*) AS station_count
FROM placed_stop_rows JOIN interior_points USING (x, y)
WHERE location_type = '1'
GROUP BY ALL
