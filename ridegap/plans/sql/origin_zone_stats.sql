-- The airport's destinations. The job's sketched median equals this one below 5,000 trips per destination.
SELECT * EXCLUDE (pu_location_id) FROM od_zone_stats WHERE pu_location_id = 132
