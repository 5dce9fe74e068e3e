-- Waits between consecutive Monday calls at each stop.
SELECT gtfs_source, stop_id, count(*) AS call_count, min(moment) AS first_second, max(moment) AS last_second,
       avg(wait) / 60 AS avg_gap_min, max(wait) / 60 AS max_gap_min
FROM (SELECT *, moment - lag(moment) OVER (PARTITION BY gtfs_source, stop_id ORDER BY moment) AS wait FROM monday_calls)
GROUP BY ALL
