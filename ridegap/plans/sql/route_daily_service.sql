-- Trips and services per route and date.
WITH days AS (
    SELECT *, unnest(generate_series(try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'),
                                     INTERVAL 1 DAY))::DATE AS service_date
    FROM gtfs_calendar
    WHERE regexp_full_match(start_date, '\d{8}') AND regexp_full_match(end_date, '\d{8}')
)
SELECT gtfs_source, route_id, service_date, count(DISTINCT trip_id) AS trip_count,
       count(DISTINCT service_id) AS service_count
FROM gtfs_trips JOIN days USING (gtfs_source, service_id)
WHERE route_id IS NOT NULL
  AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = '1'
GROUP BY ALL
