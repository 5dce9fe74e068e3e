"""Read and write CSV files with headers: the zone lookup, GTFS stops and zone-level results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegap import filesystem
from ridegap.sources import schemas

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# SQL predicate that checks whether the line in ``value`` ends inside a quoted field. A quote only
# opens a quoted field if it is the field's first character.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
HAS_UNCLOSED_QUOTE = f"""(contains(value, '"') AND value RLIKE '^(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}$')"""

# Spark reads a quoted empty string as null unless nullValue is set to something else.
_NULL_SENTINEL = "\x00"


def _replace_with_null(df: DataFrame, null_value: str | None) -> DataFrame:
    return df if null_value is None else df.replace(null_value, None)


def _scan_csv_as_strings(
    spark: SparkSession, path: str, description: str, required_columns: Sequence[str]
) -> DataFrame:
    """Read a CSV as strings with lowercase column names. The read is splittable unless a value spans lines."""
    paths = filesystem.find(spark, path, description)
    is_multiline = not spark.read.text(paths).filter(HAS_UNCLOSED_QUOTE).isEmpty()
    df = spark.read.csv(paths, header=True, multiLine=is_multiline, **CSV_OPTIONS)
    df = df.toDF(*(name.strip().lower() for name in df.columns))
    schemas.require_columns(df.columns, required_columns, path)
    return df


def scan_zone_lookup(
    spark: SparkSession, path: str, null_value: str | None = None
) -> DataFrame:
    """Read the zone lookup as ``location_id, zone, borough``. ``N/A`` is preserved unless passed as ``null_value``."""
    raw_df = _scan_csv_as_strings(
        spark, path, "zone lookup", ("LocationID", "Zone", "Borough")
    )
    zones_df = raw_df.selectExpr(
        "CAST(locationid AS BIGINT) AS location_id", "zone", "borough"
    )
    return _replace_with_null(zones_df, null_value)


def scan_gtfs_stops(spark: SparkSession, path: str) -> DataFrame:
    """Read a GTFS stops file as strings, using its parent directory name as ``gtfs_source``."""
    stops_df = _scan_csv_as_strings(
        spark, path, "stop list", ("stop_id", "stop_lat", "stop_lon", "location_type")
    )
    feed_name = filesystem.glob(spark, path)[0].path.split("/")[-2]
    return stops_df.select(
        F.lit(feed_name).alias("gtfs_source"),
        *(
            (
                F.col(name)
                if name in stops_df.columns
                else F.lit(None).cast("string").alias(name)
            )
            for name in schemas.GTFS_COLUMNS["stops"]
        ),
    )


def scan_result_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    null_value: str | None = None,
) -> DataFrame:
    """Read a result CSV. The header must match the schema; boolean values are case-insensitive."""
    df = spark.read.schema(schema).csv(
        filesystem.find(spark, path, "stored result"),
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        nullValue=_NULL_SENTINEL,
        **CSV_OPTIONS,
    )
    return _replace_with_null(df, null_value)


def write_csv(
    df: DataFrame, path: str, sort_columns: Sequence[str | Column]
) -> DataFrame:
    """Overwrite a directory with a single sorted CSV file and return a DataFrame that reads it.

    A single task writes the file, so use this only for results with at most one row per zone.
    """
    filesystem.require_replaceable(df.sparkSession, path)
    df.repartition(1).sortWithinPartitions(*sort_columns).write.csv(
        path, mode="overwrite", header=True, **CSV_OPTIONS
    )
    return scan_result_csv(df.sparkSession, path, df.schema)
