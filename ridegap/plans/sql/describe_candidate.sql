-- A line of text for each of the first three candidates.
SELECT demand_rank,
       format('{} ({}): {:,} trips, mean fare ${}, {} bus routes', coalesce(zone, 'zone ' || do_location_id),
              coalesce(borough, 'no borough'), trip_count, avg_fare::VARCHAR::DECIMAL(38, 2)::VARCHAR, bus_route_count)
           AS summary
FROM transit_gap_candidates
WHERE demand_rank <= 3
