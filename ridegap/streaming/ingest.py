"""Streaming ingestion into a deduplicated trip table that handles redelivered and late-arriving records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructType

from ridegap.operators.trips import rejection_reason, union_trips
from ridegap.sources.stored_table import StoredTable, partition_by_day
from ridegap.sources.trips import FAMILIES
from ridegap.streaming.trip_stream import TripStream
from ridegap.workspace import materialized


def _conform_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Losslessly conform raw trips to ``schema``, so that duplicates compare equal regardless of their source schema.

    ``other_values`` is a JSON object of the non-null values that are in undeclared columns or cannot be cast losslessly.
    """
    cast_columns = {
        field.name: raw_df[field.name].try_cast(field.dataType) for field in schema
    }
    rescued_columns = []
    for field in sorted(raw_df.schema, key=lambda field: field.name):
        value = raw_df[f"`{field.name}`"]
        text = value.cast("string")
        if field.dataType == DoubleType():
            text = F.when(
                value == value.try_cast("bigint"),
                value.try_cast("bigint").cast("string"),
            ).otherwise(text)
        if field.name not in cast_columns:
            rescued_columns.append(text.alias(field.name))
        elif field.dataType != schema[field.name].dataType:
            is_lossless = (
                cast_columns[field.name].try_cast(field.dataType).eqNullSafe(value)
            )
            rescued_columns.append(F.when(~is_lossless, text).alias(field.name))
    other_values = F.to_json(
        F.struct(*rescued_columns), {"ignoreNullFields": "true"}
    ).alias("other_values")
    return raw_df.select(
        *(column.alias(name) for name, column in cast_columns.items()), other_values
    )


def _prepare_batch(spark: SparkSession, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Conform and union a batch's trips from both families, and add a ``row_hash`` over all columns."""
    conformed_dfs = {}
    for family in FAMILIES:
        raw_df = (
            raw_dfs[family.service]
            if family.service in raw_dfs
            else spark.read.schema(family.schema).parquet()
        )
        conformed_dfs[family.service] = _conform_to_schema(
            raw_df, StructType.fromDDL(family.schema)
        )
    trips = union_trips(conformed_dfs).drop("source_file")
    return trips.withColumn("row_hash", F.xxhash64(*trips.columns))


def _get_distinct_new_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return distinct incoming rows not yet stored. Unlike ``subtract``, this deduplicates before its single shuffle."""
    combined_df = incoming_df.withColumn("is_stored", F.lit(False)).unionByName(
        stored_df.withColumn("is_stored", F.lit(True))
    )
    distinct_df = combined_df.groupBy(*incoming_df.columns).agg(
        F.max("is_stored").alias("is_stored")
    )
    return distinct_df.filter("NOT is_stored").drop("is_stored")


def follow_trips(stream: TripStream) -> StreamingQuery:
    """Start a query that deduplicates each batch against the table and appends the new trips.

    Trips have no primary key, so two rows are duplicates if all columns except the source file match,
    including undeclared ones. Duplicates share a pickup date, so only the day partitions present in
    the batch are read. A semi join on ``row_hash`` limits the stored rows shuffled for exact comparison.
    """
    table = StoredTable(
        stream.spark, stream.table_dir, partition_by_day("pickup_datetime")
    )

    def append_new_trips(batch_df: DataFrame, progress: dict) -> None:
        incoming_df = _prepare_batch(stream.spark, stream.whole_rows(batch_df))
        if not table.exists:
            table.append(incoming_df.distinct(), progress)
            return
        keys = incoming_df.filter(table.in_stored_partition()).select(
            "pickup_datetime", "row_hash"
        )
        with materialized(keys.distinct(), "late-trips") as late_keys:
            table.append(
                _get_distinct_new_rows(
                    incoming_df,
                    table.read(beside=late_keys).join(
                        late_keys, "row_hash", "left_semi"
                    ),
                ),
                progress,
            )

    return stream.feed(
        stream.trips().select("source_file"), "append", table, append_new_trips
    )


def count_trips_per_day(trips: DataFrame) -> DataFrame:
    """Count total and valid trips per service and pickup date."""
    return trips.groupBy(
        "service_type", F.col("pickup_datetime").cast("date").alias("pickup_date")
    ).agg(
        F.count("*").alias("trip_count"),
        F.count_if(rejection_reason().isNull()).alias("valid_count"),
    )
