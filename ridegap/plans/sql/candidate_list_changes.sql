-- The bus-only list beside the list that also counts the subway.
SELECT do_location_id, s.zone, s.trip_count, station_count,
       b.demand_rank AS bus_only_rank, t.demand_rank AS final_rank,
       CASE WHEN final_rank IS NULL THEN 'dropped' WHEN bus_only_rank IS NULL THEN 'added' ELSE 'kept' END AS change
FROM zone_transit_status s
LEFT JOIN bus_gap_candidates b USING (do_location_id)
LEFT JOIN transit_gap_candidates t USING (do_location_id)
WHERE b.demand_rank IS NOT NULL OR t.demand_rank IS NOT NULL
