"""Operators for combining and validating GTFS feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.parsing import cast_lenient, namespaced_id
from ridegap.operators.balance import skew_safe_join
from ridegap.operators.keys import ROUTE_KEY, SERVICE_KEY, SHAPE_KEY, STOP_KEY, TRIP_KEY
from ridegap.operators.shapes import is_valid_vertex
from ridegap.operators.stops import has_valid_coordinates

# The id column of each table in a bus feed.
ID_COLUMNS = {
    "agency": "agency_id",
    "routes": "route_id",
    "trips": "trip_id",
    "stop_times": "trip_id",
    "shapes": "shape_id",
    "calendar": "service_id",
}

NAMESPACED_IDS = ("agency_id", "route_id", "trip_id", "shape_id")

VALIDATED_TABLES = ("trips", "stop_times", "shapes", "stops", "routes", "calendar")


def namespace_ids(df: DataFrame) -> DataFrame:
    """Prefix agency, route, trip and shape ids with the feed name to prevent collisions across feeds."""
    id_columns = [name for name in NAMESPACED_IDS if name in df.columns]
    return df.withColumns(
        {name: namespaced_id(F.col("gtfs_source"), F.col(name)) for name in id_columns}
    )


def build_load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the row count, distinct id count and id range per feed for each table in :data:`ID_COLUMNS`."""
    ids = reduce(
        DataFrame.unionByName,
        (
            tables[name].selectExpr(
                "gtfs_source", f"'{name}' AS table_name", f"{column} AS id"
            )
            for name, column in ID_COLUMNS.items()
        ),
    )
    feed_stats = (
        ids.groupBy("gtfs_source", "table_name", "id")
        .count()
        .groupBy("gtfs_source", "table_name")
        .agg(
            F.expr(
                "struct(sum(count) AS rows, count(id) AS ids, min(id) AS first, max(id) AS last) AS totals"
            )
        )
        .groupBy("gtfs_source")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(table_name, totals))) AS by_table"
            )
        )
    )
    return feed_stats.withColumn(
        "table_name", F.explode(F.lit(list(ID_COLUMNS)))
    ).selectExpr(
        "gtfs_source",
        "table_name",
        "coalesce(by_table[table_name].rows, 0) AS row_count",
        "coalesce(by_table[table_name].ids, 0) AS id_count",
        "by_table[table_name].first AS first_id",
        "by_table[table_name].last AS last_id",
    )


def _find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    return skew_safe_join(
        df, reference_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def _find_rule_violations(df: DataFrame, rule: Column) -> DataFrame:
    return df.filter(~rule.eqNullSafe(True))


def validate_feeds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check :data:`VALIDATED_TABLES` and return one row per violation, with the invalid record as JSON."""
    trips, stop_times, shapes, stops, routes, calendar = (
        tables[name] for name in VALIDATED_TABLES
    )
    violations = {
        ("trips", "unknown_route"): _find_unmatched_rows(trips, routes, ROUTE_KEY),
        ("trips", "unknown_service"): _find_unmatched_rows(
            trips, calendar, SERVICE_KEY
        ),
        ("trips", "unknown_shape"): _find_unmatched_rows(trips, shapes, SHAPE_KEY),
        ("trips", "no_stop_times"): _find_unmatched_rows(trips, stop_times, TRIP_KEY),
        ("stop_times", "unknown_trip"): _find_unmatched_rows(
            stop_times, trips, TRIP_KEY
        ),
        ("stop_times", "unknown_stop"): _find_unmatched_rows(
            stop_times, stops, STOP_KEY
        ),
        ("stop_times", "bad_sequence"): stop_times.filter(
            cast_lenient(F.col("stop_sequence")).isNull()
        ),
        ("shapes", "bad_vertex"): _find_rule_violations(shapes, is_valid_vertex()),
        ("stops", "bad_position"): _find_rule_violations(
            stops, has_valid_coordinates()
        ),
    }
    return reduce(
        DataFrame.unionByName,
        (
            invalid_df.selectExpr(
                "gtfs_source",
                f"'{table}' AS table_name",
                f"'{problem}' AS problem",
                "to_json(struct(*)) AS record",
            )
            for (table, problem), invalid_df in violations.items()
        ),
    )


def count_problems(violations: DataFrame) -> DataFrame:
    """Count invalid rows per feed and problem type."""
    return violations.groupBy("gtfs_source", "problem").agg(
        F.count("*").alias("row_count")
    )
