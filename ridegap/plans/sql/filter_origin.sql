-- All rows picked up at the airport.
SELECT * FROM unified_trips WHERE pu_location_id = 132
