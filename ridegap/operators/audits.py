"""Data quality reports on trips and zones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from ridegap.functions.constants import array_literal
from ridegap.operators.balance import repartition_by_row_count
from ridegap.operators.keys import ZONE_PAIR_KEY
from ridegap.operators.trips import TRIP_COLUMNS, rejection_reason
from ridegap.workspace import materialize

_FILE_KEY = ["service_type", "source_file"]

_IS_MISFILED = """
    pickup_datetime IS NULL
    OR NOT contains(source_file, substring_index(CAST(CAST(pickup_datetime AS DATE) AS STRING), '-', 2))"""


def _count_duplicate_rows(trips: DataFrame) -> DataFrame:
    """Return the file key and number of extra copies (``repeated_rows``) for each duplicated row.

    Most rows are unique, so only rows that share a hash are compared column by column.
    """
    row_hash = F.xxhash64(
        "source_file", *(name for name in TRIP_COLUMNS if name != "operator")
    )
    hashes = repartition_by_row_count(
        trips.select(row_hash.alias("shared_hash")), trips.count(), "shared_hash"
    )
    duplicate_hashes = materialize(
        hashes.groupBy("shared_hash").count().filter("count > 1").drop("count"),
        "shared-hashes",
    )
    candidates = trips.join(
        duplicate_hashes, row_hash == duplicate_hashes["shared_hash"], "left_semi"
    )
    duplicate_counts = candidates.groupBy(*trips.drop("operator").columns).agg(
        F.expr("count(*) - 1 AS repeated_rows")
    )
    return duplicate_counts.filter("repeated_rows > 0").select(
        *_FILE_KEY, "repeated_rows"
    )


def audit_trip_files(trips: DataFrame) -> DataFrame:
    """Count each file's rows by validation result, along with its out-of-month and duplicate rows.

    ``trips`` must still have all raw columns. Only candidate duplicates are held or shuffled as full rows.
    """
    conditions = {
        "row_count": "true",
        "incomplete_rows": "reason = 'incomplete'",
        "not_positive_rows": "reason = 'not_positive'",
        "valid_rows": "reason IS NULL",
        "misfiled_rows": _IS_MISFILED,
    }
    row_flags = trips.withColumn("reason", rejection_reason()).selectExpr(
        *_FILE_KEY,
        *(f"{condition} AS {name}" for name, condition in conditions.items()),
    )
    return (
        row_flags.unionByName(_count_duplicate_rows(trips), allowMissingColumns=True)
        .groupBy(*_FILE_KEY)
        .agg(
            *(F.count_if(name).alias(name) for name in conditions),
            F.expr("coalesce(sum(repeated_rows), 0) AS repeated_rows"),
        )
    )


def get_invalid_trips(trips: DataFrame) -> DataFrame:
    """Return the rows dropped during cleaning, each with its rejection ``reason``."""
    return trips.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def profile_columns(
    raw_df: DataFrame, file_schemas: Mapping[str, Mapping[str, DataType]]
) -> DataFrame:
    """Profile each column per ``source_file``: stored type, source type, null count and sum of finite values."""
    profiles = []
    for field in raw_df.drop("source_file").schema:
        column = raw_df[f"`{field.name}`"]
        numeric_value = (
            column if isinstance(field.dataType, NumericType) else F.lit(None)
        ).cast("double")
        profile = F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("stored_type"),
            F.count_if(column.isNull()).alias("null_count"),
            F.sum(F.when(F.abs(numeric_value) < float("inf"), numeric_value)).alias(
                "value_sum"
            ),
        )
        profiles.append(profile)
    per_file = raw_df.groupBy("source_file").agg(
        F.count("*").alias("row_count"), F.array(*profiles).alias("profiles")
    )

    join_keys = ["source_file", "column_name"]
    type_rows = [
        [file, name, dtype.simpleString()]
        for file, schema in file_schemas.items()
        for name, dtype in schema.items()
    ]
    exploded_types = raw_df.sparkSession.tvf.explode(
        array_literal(type_rows, "array<array<string>>")
    )
    file_types = exploded_types.selectExpr("col[0]", "col[1]", "col[2]").toDF(
        *join_keys, "file_type"
    )
    column_stats = per_file.select(
        "source_file", "row_count", F.inline("profiles")
    ).join(file_types, join_keys, "left")
    return column_stats.select(
        *join_keys, "stored_type", "file_type", "row_count", "null_count", "value_sum"
    )


def tally_refunds(trips: DataFrame) -> DataFrame:
    """Aggregate zone pair totals for :func:`compute_net_demand` and refund rows for :func:`get_unmatched_refunds`.

    Rows that are identical apart from their source file count as one trip. A refund has a negative
    fare and cancels the trip that differs only in the fare's sign. Grouping on the absolute fare
    matches a trip with its duplicates and refunds in a single shuffle.
    """
    unsigned = trips.withColumns(
        {"is_refund": F.expr("fare_amount < 0"), "fare_amount": F.abs("fare_amount")}
    )
    dedup_keys = trips.drop("source_file").columns
    deduplicated = (
        unsigned.filter("fare_amount > 0")
        .groupBy(*dedup_keys)
        .agg(
            F.expr("count_if(NOT is_refund) AS charges"),
            F.expr("any(is_refund) AS is_refunded"),
        )
    )
    refund = F.struct(*dedup_keys).withField("fare_amount", -F.col("fare_amount"))
    is_unmatched = F.col("charges") == 0
    valid_or_unmatched = deduplicated.filter(is_unmatched | rejection_reason().isNull())
    return valid_or_unmatched.groupBy(
        *ZONE_PAIR_KEY, F.when(is_unmatched, refund).alias("unmatched")
    ).agg(
        F.sum("charges").alias("valid_rows"),
        F.expr("sum(charges - 1) AS repeated_rows"),
        F.expr("count_if(is_refunded) AS refunded_trips"),
        F.expr("count_if(NOT is_refunded) AS net_trips"),
        F.expr("sum(if(is_refunded, fare_amount, 0)) AS refunded_fare"),
        F.expr("sum(if(is_refunded, 0, fare_amount)) AS net_fare"),
    )


def get_unmatched_refunds(refund_totals: DataFrame) -> DataFrame:
    """Return the distinct refunds that have no matching charge."""
    return refund_totals.filter("unmatched IS NOT NULL").select("unmatched.*")


def compute_net_demand(refund_totals: DataFrame) -> DataFrame:
    """Return valid row counts per zone pair, split into duplicates, refunded trips and net trips, with fare totals."""
    return refund_totals.filter(
        "unmatched IS NULL AND pu_location_id IS NOT NULL"
    ).drop("unmatched")


def audit_zone_ids(
    trips: DataFrame, lookup: DataFrame, polygons: DataFrame
) -> DataFrame:
    """Reconcile zone ids across trips, the zone lookup and polygons, with one row per id found in any of them."""
    trip_endpoints = trips.selectExpr(
        "posexplode(array(pu_location_id, do_location_id)) AS (end_no, location_id)"
    )
    trip_counts = (
        trip_endpoints.filter("location_id IS NOT NULL")
        .groupBy("location_id")
        .agg(
            F.expr("count_if(end_no = 0)").alias("pickup_count"),
            F.expr("count_if(end_no = 1)").alias("dropoff_count"),
        )
    )
    lookup_names = lookup.selectExpr(
        "location_id", "struct(zone, borough) AS listed_as"
    )
    polygon_names = polygons.selectExpr(
        "location_id", "struct(zone, borough) AS drawn_as"
    )
    reference_zones = (
        lookup_names.join(polygon_names, "location_id", "full")
        .groupBy("location_id")
        .agg(
            F.expr("any(listed_as IS NOT NULL)").alias("listed"),
            F.count("drawn_as").alias("polygon_count"),
            F.expr("any(listed_as != drawn_as)").alias("name_differs"),
        )
    )
    return (
        reference_zones.join(trip_counts, "location_id", "full")
        .select(
            "location_id",
            "listed",
            "polygon_count",
            "pickup_count",
            "dropoff_count",
            "name_differs",
        )
        .fillna(0)
        .fillna(False)
    )
