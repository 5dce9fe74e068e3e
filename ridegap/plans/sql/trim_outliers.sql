-- The airport's trips after the outlier cut.
SELECT * FROM trimmed_trips WHERE pu_location_id = 132
