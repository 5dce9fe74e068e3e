-- The size of each station marker.
SELECT *, (15 * station_count + 20)::DOUBLE AS weight FROM station_counts
