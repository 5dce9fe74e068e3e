-- Distinct calls with a stop and a readable time, in seconds after midnight.
SELECT DISTINCT gtfs_source, trip_id, stop_id,
       parts[1]::BIGINT * 3600 + parts[2]::BIGINT * 60 + parts[3]::BIGINT AS moment
FROM (
    SELECT *, string_split(trim(departure_time), ':') AS parts
    FROM gtfs_stop_times
    WHERE stop_id IS NOT NULL AND regexp_full_match(departure_time, ' *\d\d?:[0-5]\d:[0-5]\d *')
)
