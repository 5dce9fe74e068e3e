-- Airport trips by borough and transit class.
SELECT borough,
       sum(if(transit_status = 'bus_and_subway', trip_count, 0))::BIGINT AS bus_and_subway,
       sum(if(transit_status = 'bus_only', trip_count, 0))::BIGINT AS bus_only,
       sum(if(transit_status = 'subway_only', trip_count, 0))::BIGINT AS subway_only,
       sum(if(transit_status = 'gap', trip_count, 0))::BIGINT AS gap
FROM zone_transit_status
WHERE borough IS NOT NULL
GROUP BY ALL
