"""Design new routes from the origin through gap zones, subject to a running time limit.

This is an orienteering problem, which has no efficient exact solution. One draft route is seeded
from each reachable site and extended by greedy insertion, and the best draft is selected. Each
draft is a row, built to completion by a single expression. Candidate sites are passed to it as an
array whose size is bounded by the number of zones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegap import defaults
from ridegap.functions.geometry import distance
from ridegap.operators.balance import repartition_for_parallelism
from ridegap.operators.keys import STOP_KEY, TRIP_KEY
from ridegap.operators.sketches import estimate_medians
from ridegap.workspace import materialize

# Fall back to 10 mph when no speed can be estimated from the timetable.
FALLBACK_FEET_PER_MIN = 10 * defaults.FEET_PER_MILE / 60

_SITE_SCHEMA = "struct<location_id:bigint,trip_count:bigint,x:double,y:double>"
_DRAFT_ROUTE_SCHEMA = (
    f"struct<stops:array<{_SITE_SCHEMA}>,minutes:double,is_full:boolean>"
)


def estimate_scheduled_speed(stop_times: DataFrame, stop_points: DataFrame) -> float:
    """Estimate bus speed in feet per minute, using the straight-line distance from each trip's first to last stop.

    Takes the median across trips to be robust to loop routes, misplaced stops and incorrect times.
    """
    stop_event = F.struct("second", "stop_id")
    trip_endpoints = stop_times.groupBy(*TRIP_KEY).agg(
        F.min(stop_event).alias("start"), F.max(stop_event).alias("finish")
    )
    for endpoint in ("start", "finish"):
        stop_coords = stop_points.select(
            *STOP_KEY, F.struct("x", "y").alias(f"{endpoint}_at")
        )
        trip_endpoints = trip_endpoints.withColumn(
            "stop_id", F.col(f"{endpoint}.stop_id")
        ).join(stop_coords, STOP_KEY)
    distance_ft = distance("start_at.x", "start_at.y", "finish_at.x", "finish_at.y")
    speeds = trip_endpoints.select(
        F.try_divide(distance_ft * 60, F.expr("finish.second - start.second")).alias(
            "speed"
        )
    )
    return (
        estimate_medians(speeds, speed="speed").first().speed or FALLBACK_FEET_PER_MIN
    )


def snap_to_existing_stops(zones: DataFrame, existing_stops: DataFrame) -> DataFrame:
    """Snap each zone's ``x, y`` to the nearest existing stop in that zone, which is known to be on a street.

    Adds that stop's ``gtfs_source, stop_id``. These are null for zones that need a new stop, which
    keep their centroid coordinates.
    """
    stops = existing_stops.select(
        "location_id", F.struct(*STOP_KEY, "x", "y").alias("stop")
    )
    sort_key = F.struct(distance("x", "y", "stop.x", "stop.y"), "stop")
    zones_with_stop = (
        zones.join(stops, "location_id", "left")
        .groupBy(*zones.columns)
        .agg(F.min(sort_key)["stop"].alias("stop"))
    )
    return zones_with_stop.selectExpr(
        *zones.drop("x", "y").columns,
        "stop.gtfs_source",
        "stop.stop_id",
        "coalesce(stop.x, x) AS x",
        "coalesce(stop.y, y) AS y",
    )


def _distance_ft(start: Column, end: Column) -> Column:
    return F.hypot(end["x"] - start["x"], end["y"] - start["y"])


def _draft_route_struct(
    stops: Column, minutes: Column, is_full: bool = False
) -> Column:
    return F.struct(stops, minutes, F.lit(is_full)).cast(_DRAFT_ROUTE_SCHEMA)


@dataclass(frozen=True)
class RouteDesigner:
    """Designs new routes using a greedy insertion heuristic.

    :param max_minutes: maximum running time from the origin to a route's last stop.
    :param dwell_minutes: dwell time added for each stop.
    """

    feet_per_min: float
    max_routes: int = 3
    max_minutes: float = 75.0
    dwell_minutes: float = 1.0

    def design(self, sites: DataFrame, origin_id: int) -> DataFrame:
        """Return one row per stop of each proposed route. Each gap zone is served at most once.

        Stop 0 is the origin, and ``path`` is the polyline from the origin to the row's stop.

        :param sites: ``location_id, trip_count, x, y`` for the gap zones and the origin. No routes are
            returned if the origin is missing. Other columns are passed through.
        """
        trip_count = F.when(F.col("location_id") == origin_id, 0).otherwise(
            F.col("trip_count")
        )
        sites = materialize(sites.withColumn("trip_count", trip_count), "stop-sites")
        site = F.struct("location_id", "trip_count", "x", "y").cast(_SITE_SCHEMA)
        origin = sites.filter(F.col("location_id") == origin_id).select(site).scalar()
        sites_with_origin = sites.select(
            "location_id", site.alias("site"), origin.alias("origin")
        )
        direct_legs = sites_with_origin.withColumn(
            "minutes", self._minutes(_distance_ft(F.col("origin"), F.col("site")))
        )
        is_candidate = (F.col("location_id") != origin_id) & (
            F.col("minutes") <= self.max_minutes
        )
        candidate_sites = materialize(direct_legs.filter(is_candidate), "open-sites")

        stops = sites.selectExpr(
            "0L AS route_no", "0L AS stop_no", "location_id"
        ).limit(0)
        for route_no in range(1, self.max_routes + 1):
            best_route = self._best_route(
                candidate_sites.join(stops, "location_id", "left_anti")
            )
            stops = stops.union(
                materialize(
                    best_route.select(F.lit(route_no), F.posexplode("location_ids")),
                    "route",
                )
            )
        return self._timetable(sites, stops)

    def _minutes(self, distance_ft: Column) -> Column:
        return distance_ft / self.feet_per_min + self.dwell_minutes

    def _with_next_stop(self, draft: Column, sites: Column) -> Column:
        """Insert the stop with the most trips per added minute, or mark the draft full if none fits the time limit."""
        stops = draft["stops"]

        def build_insertions(site: Column) -> Column:
            def score_insertion(previous_stop: Column, index: Column) -> Column:
                next_stop = F.get(stops, index + 1)
                next_leg_delta_ft = F.coalesce(
                    _distance_ft(site, next_stop)
                    - _distance_ft(previous_stop, next_stop),
                    F.lit(0.0),
                )
                added_minutes = self._minutes(
                    _distance_ft(previous_stop, site) + next_leg_delta_ft
                )
                cost = F.try_divide(added_minutes, site["trip_count"])
                return F.struct(
                    cost.alias("cost"),
                    site.alias("site"),
                    index.alias("place"),
                    added_minutes.alias("added"),
                )

            return F.transform(stops, score_insertion)

        def apply_insertion(acc: Column, insertion: Column) -> Column:
            return _draft_route_struct(
                F.array_insert(stops, insertion["place"] + 2, insertion["site"]),
                acc["minutes"] + insertion["added"],
            )

        insertions = F.flatten(
            F.transform(
                F.filter(sites, lambda site: ~F.array_contains(stops, site)),
                build_insertions,
            )
        )
        feasible_insertions = F.filter(
            insertions,
            lambda insertion: draft["minutes"] + insertion["added"] <= self.max_minutes,
        )
        best_or_empty = F.array_compact(F.array(F.array_min(feasible_insertions)))
        return F.aggregate(
            best_or_empty,
            _draft_route_struct(stops, draft["minutes"], is_full=True),
            apply_insertion,
        )

    def _best_route(self, candidate_sites: DataFrame) -> DataFrame:
        """Return ``location_ids`` of the draft with the most trips, or null if there are no drafts.

        Ties are broken by shortest running time.
        """

        def extend_draft(draft: Column, _: Column) -> Column:
            return F.when(draft["is_full"], draft).otherwise(
                self._with_next_stop(draft, F.col("sites"))
            )

        seeds = repartition_for_parallelism(
            candidate_sites.withColumn(
                "sites", candidate_sites.agg(F.collect_list("site")).scalar()
            ),
            "location_id",
        )
        initial_draft = _draft_route_struct(F.array("origin", "site"), F.col("minutes"))
        drafts = seeds.select(
            F.aggregate("sites", initial_draft, extend_draft).alias("d")
        )
        sort_key = (
            "-aggregate(d.stops.trip_count, 0L, (sum, trips) -> sum + trips), d.minutes"
        )
        return drafts.selectExpr(
            f"min(struct({sort_key}, d.stops.location_id AS ids)).ids AS location_ids"
        )

    def _timetable(self, sites: DataFrame, stops: DataFrame) -> DataFrame:
        route_window = Window.partitionBy("route_no").orderBy("stop_no")
        legs = (
            stops.join(sites, "location_id")
            .withColumn("previous", F.lag(F.struct("x", "y")).over(route_window))
            .withColumn(
                "leg_ft",
                F.coalesce(distance("previous.x", "previous.y", "x", "y"), F.lit(0.0)),
            )
        )
        driving_minutes = F.sum("leg_ft").over(route_window) / self.feet_per_min
        return legs.select(
            "route_no",
            "stop_no",
            *sites.columns,
            F.sum("trip_count").over(route_window).alias("cumulative_trips"),
            (F.col("leg_ft") / defaults.FEET_PER_MILE).alias("leg_mi"),
            (driving_minutes + F.col("stop_no") * self.dwell_minutes).alias(
                "elapsed_min"
            ),
            F.collect_list(F.struct("x", "y")).over(route_window).alias("path"),
        )
