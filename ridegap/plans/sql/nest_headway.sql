-- The headways of each route's representative direction.
SELECT gtfs_source, route_id,
       {'peak': peak, 'offpeak': offpeak,
        'by_hour': map_from_entries(list((departure_hour::VARCHAR, h.headway_min) ORDER BY departure_hour))}
           AS headway_min
FROM route_period_headways JOIN route_hourly_headways h USING (gtfs_source, route_id, direction_id)
WHERE is_representative
GROUP BY gtfs_source, route_id, peak, offpeak
