"""Read monthly Parquet files of street-hail and ride-hail trips.

Schemas drift between months as publishers add columns and change their types and casing. Each file's
schema is read first, then the files are cast to a merged schema that preserves every column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ridegap import filesystem
from ridegap.functions.parsing import unescape_path
from ridegap.session import run_concurrently
from ridegap.sources import schemas


@dataclass(frozen=True)
class TripFamily:
    """File prefix, schema and required columns for one taxi service."""

    service: str
    file_prefix: str
    schema: str
    required_columns: tuple[str, ...]

    def pattern(self, folder: str) -> str:
        """Return a glob pattern matching monthly files or a combined table. Either may be a directory."""
        return f"{folder}/{self.file_prefix}*.parquet"


YELLOW = TripFamily(
    "yellow",
    "yellow_tripdata",
    schemas.YELLOW_TRIPS_SCHEMA,
    (
        "tpep_pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "fare_amount",
    ),
)
HVFHV = TripFamily(
    "hvfhv",
    "fhvhv_tripdata",
    schemas.HVFHV_TRIPS_SCHEMA,
    (
        "hvfhs_license_num",
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_miles",
        "base_passenger_fare",
    ),
)
FAMILIES = (YELLOW, HVFHV)

TripFiles = Mapping[TripFamily, Sequence[filesystem.FileEntry]]
# Maps a file's lowercase column names to their data types.
ColumnTypes = dict[str, DataType]


def find_trip_files(spark: SparkSession, folder: str) -> TripFiles:
    """List the trip files in a directory by family. At least one family must have files."""
    files_by_family = {
        family: filesystem.glob(spark, family.pattern(folder)) for family in FAMILIES
    }
    if not any(files_by_family.values()):
        prefixes = " or ".join(family.file_prefix for family in FAMILIES)
        raise FileNotFoundError(f"no {prefixes} files in {folder}")
    return files_by_family


def _widen_type(data_type: DataType) -> DataType:
    """Return the widened type used to read a column. All timestamps are read without a time zone."""
    if isinstance(data_type, IntegralType):
        return LongType()
    return {FloatType(): DoubleType(), TimestampType(): TimestampNTZType()}.get(
        data_type, data_type
    )


def read_file_schemas(
    spark: SparkSession, files: TripFiles
) -> dict[filesystem.FileEntry, ColumnTypes]:
    """Read each file's column types. Raise on a missing required column, which would silently drop the file's trips."""

    def read_schema(
        family: TripFamily, file: filesystem.FileEntry
    ) -> tuple[filesystem.FileEntry, ColumnTypes]:
        schema = spark.read.parquet(file.pattern).schema
        schemas.require_columns(schema.names, family.required_columns, file.path)
        return file, {
            field.name.lower(): _widen_type(field.dataType) for field in schema
        }

    return dict(
        run_concurrently(
            spark,
            (
                partial(read_schema, family, file)
                for family in files
                for file in files[family]
            ),
        )
    )


def _merge_schemas(
    family: TripFamily, file_schemas: Iterable[ColumnTypes]
) -> ColumnTypes:
    """Merge schemas with declared columns first. Numeric type conflicts resolve to double, all others to string."""
    types_by_column = defaultdict(set)
    for file_schema in file_schemas:
        for name, data_type in file_schema.items():
            types_by_column[name].add(data_type)
    merged_schema = {
        field.name: field.dataType for field in StructType.fromDDL(family.schema)
    }
    for name, data_types in types_by_column.items():
        fallback_type = (
            DoubleType()
            if all(isinstance(data_type, NumericType) for data_type in data_types)
            else StringType()
        )
        merged_schema[name] = (
            data_types.pop() if len(data_types) == 1 else fallback_type
        )
    return merged_schema


def _read_same_schema_files(
    spark: SparkSession,
    files: Sequence[filesystem.FileEntry],
    file_schema: ColumnTypes,
    merged_schema: ColumnTypes,
) -> DataFrame:
    schema = StructType(
        [
            StructField(name, data_type)
            for name, data_type in (merged_schema | file_schema).items()
        ]
    )
    df = spark.read.schema(schema).parquet(*(file.pattern for file in files))
    casts = {
        name: df[f"`{name}`"].cast(merged_schema[name])
        for name in file_schema
        if file_schema[name] != merged_schema[name]
    }
    return df.withColumns(casts) if casts else df


def fill_source_file(
    raw_df: DataFrame, family: TripFamily, by_path: bool = False
) -> DataFrame:
    """Populate ``source_file`` from each row's input file path.

    A combined table already stores the original file names. These are preserved unless ``by_path`` is set.
    """
    prefix = family.file_prefix
    suffix_expr = (
        f"substring_index(substring_index(input_file_name(), '/{prefix}', -1), '/', 1)"
    )
    file_name = unescape_path(F.expr(f"concat('{prefix}', {suffix_expr})"))
    return raw_df.withColumn(
        "source_file", file_name if by_path else F.coalesce("source_file", file_name)
    )


def read_trip_files(
    spark: SparkSession, files: TripFiles, by_path: bool = False
) -> dict[str, DataFrame]:
    """Read raw trips by service using a merged schema with lowercase column names. Missing columns are null."""
    file_schemas = read_file_schemas(spark, files)
    trips_by_service = {}
    for family in filter(files.get, files):
        files_by_schema = defaultdict(list)
        for file in files[family]:
            files_by_schema[tuple(file_schemas[file].items())].append(file)
        merged_schema = _merge_schemas(family, map(dict, files_by_schema))
        dfs = (
            _read_same_schema_files(spark, group, dict(file_schema), merged_schema)
            for file_schema, group in files_by_schema.items()
        )
        trips_by_service[family.service] = reduce(
            DataFrame.union, (fill_source_file(df, family, by_path) for df in dfs)
        )
    return trips_by_service


def scan_trips(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all raw trips in a directory, keyed by service."""
    return read_trip_files(spark, find_trip_files(spark, folder))
