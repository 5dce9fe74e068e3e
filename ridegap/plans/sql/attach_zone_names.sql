-- Destination statistics with zone names.
SELECT * EXCLUDE (fare_median) FROM origin_zone_stats
