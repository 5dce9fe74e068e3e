"""Join and grouping keys. GTFS ids are only unique within a feed, so their keys include ``gtfs_source``."""

ROUTE_KEY = ["gtfs_source", "route_id"]
DIRECTION_KEY = ["gtfs_source", "route_id", "direction_id"]
TRIP_KEY = ["gtfs_source", "trip_id"]
SHAPE_KEY = ["gtfs_source", "shape_id"]
STOP_KEY = ["gtfs_source", "stop_id"]
SERVICE_KEY = ["gtfs_source", "service_id"]

ZONE_PAIR_KEY = ["pu_location_id", "do_location_id"]
ORIGIN_SERVICE_KEY = ["pu_location_id", "service_type"]
