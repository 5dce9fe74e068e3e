-- The services that run on Mondays.
SELECT DISTINCT gtfs_source, service_id FROM gtfs_calendar WHERE monday = '1'
