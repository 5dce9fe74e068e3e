-- Listed routes with their agency's name, or else its id.
SELECT r.*, coalesce(max(agency_name), r.agency_id) AS agency
FROM gtfs_routes r
LEFT JOIN gtfs_agency a ON r.gtfs_source = a.gtfs_source AND r.agency_id IS NOT DISTINCT FROM a.agency_id
GROUP BY r.gtfs_source, route_id, r.agency_id, route_short_name, route_long_name, route_type
