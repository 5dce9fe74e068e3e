"""Streaming queries that maintain demand tables from the trip stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridegap import defaults
from ridegap.operators import demand, gaps
from ridegap.operators.trips import filter_origin, valid_trips
from ridegap.session import overridden
from ridegap.sources.stored_table import StoredTable, partition_by_day
from ridegap.streaming.trip_stream import TripStream
from ridegap.study import Study
from ridegap.workspace import materialize, materialized

# Trips are pre-aggregated before the shuffle, so state is one row per zone. Each partition writes a file per batch.
_STATE_PARTITIONS = 4


def _start_origin_query(
    stream: TripStream, origin_id: int, transform: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    """Start a running aggregation per destination, overwriting the table with ``transform(stats)`` after each batch."""
    table = StoredTable(stream.spark, stream.table_dir)
    running_stats = demand.compute_destination_stats(
        filter_origin(valid_trips(stream.trips()), origin_id)
    )
    with overridden(
        stream.spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        return stream.feed(
            running_stats,
            "complete",
            table,
            lambda stats, progress: table.replace(transform(stats), progress),
        )


def start_destination_stats_query(stream: TripStream, study: Study) -> StreamingQuery:
    """Start a query that maintains trip, distance and fare statistics for the origin's destinations."""
    return _start_origin_query(
        stream, study.origin_id, partial(demand.attach_zone_names, lookup=study.lookup)
    )


@dataclass(frozen=True)
class StaticCoverage:
    """An origin's bus and subway coverage, materialized to avoid repeating the spatial joins in every batch."""

    origin_id: int
    lookup: DataFrame
    route_counts: DataFrame
    stations: DataFrame

    @classmethod
    def of(cls, study: Study) -> StaticCoverage:
        """Compute and materialize a study's coverage tables."""
        study.inputs.check_gtfs(["trips", "shapes"])
        study.inputs.check_gtfs(["stops"])
        route_counts = materialize(study.route_counts, "route-counts")
        return cls(
            study.origin_id,
            study.lookup,
            route_counts,
            materialize(study.station_coverage, "stations"),
        )


def start_candidates_query(
    stream: TripStream, coverage: StaticCoverage, top_n: int = defaults.TOP_N
) -> StreamingQuery:
    """Start a query that maintains the top transit gaps. Each batch overwrites the whole ranking."""

    def rank_gaps(stats: DataFrame) -> DataFrame:
        named_stats = demand.attach_zone_names(stats, coverage.lookup)
        top_gaps = gaps.get_top_transit_gaps(
            gaps.classify_zones(named_stats, coverage.route_counts, coverage.stations),
            top_n,
        )
        return top_gaps.drop("avg_distance_mi", "bus_route_count")

    return _start_origin_query(stream, coverage.origin_id, rank_gaps)


def _merge_hourly_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    key_columns = ["pu_location_id", "window_start"]
    sum_exprs = (F.sum(name).alias(name) for name in stored.drop(*key_columns).columns)
    return stored.unionByName(arrived).groupBy(*key_columns).agg(*sum_exprs)


def follow_hourly_pickups(stream: TripStream) -> StreamingQuery:
    """Upsert trip and fare totals per zone and hour. Each batch rewrites only the affected day partitions."""
    table = StoredTable(
        stream.spark, stream.table_dir, partition_by_day("window_start")
    )

    def upsert(batch_df: DataFrame, progress: dict) -> None:
        with materialized(
            demand.aggregate_hourly_pickups(batch_df), "hours"
        ) as hourly_totals:
            table.merge(hourly_totals, _merge_hourly_totals, progress)

    pickups_df = valid_trips(stream.trips()).select(
        "service_type", "pu_location_id", "pickup_datetime", "fare_amount"
    )
    return stream.feed(pickups_df, "append", table, upsert)
