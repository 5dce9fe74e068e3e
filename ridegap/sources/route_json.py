"""Read and write route documents as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegap import filesystem
from ridegap.sources import schemas


def write_route_json(routes_df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with UTF-8 JSON Lines sorted by route and return a DataFrame that reads the output."""
    filesystem.require_replaceable(routes_df.sparkSession, path)
    sorted_df = routes_df.orderBy("gtfs_source", "route_id")
    sorted_df.write.json(
        path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False
    )
    return routes_df.sparkSession.read.schema(schemas.ROUTE_RESULT_SCHEMA).json(
        path, mode="FAILFAST"
    )


def scan_route_json(spark: SparkSession, path: str) -> DataFrame:
    """Read route documents from files that each contain either JSON Lines or a single JSON array."""
    paths = filesystem.find(spark, path, "route documents")

    def texts(whole_files: bool) -> DataFrame:
        text_df = spark.read.text(paths, wholetext=whole_files)
        return text_df.select("_metadata.file_path", "_metadata.file_size", "value")

    lines_df = texts(whole_files=False)
    array_files_df = lines_df.filter(F.col("value").rlike(r"^\s*\[")).select(
        "file_path", "file_size"
    )
    max_array_file_size = array_files_df.agg(F.max("file_size")).first()[0]
    if max_array_file_size is None:
        return spark.read.schema(schemas.ROUTE_RESULT_SCHEMA).json(
            paths, mode="FAILFAST"
        )
    json_arrays_df = (
        texts(whole_files=True)
        .filter(F.col("file_size") <= max_array_file_size)
        .join(array_files_df, "file_path", "left_semi")
    )
    json_lines_df = lines_df.filter("trim(value) != ''").join(
        array_files_df, "file_path", "left_anti"
    )
    documents = F.from_json(
        "value", f"array<struct<{schemas.ROUTE_RESULT_SCHEMA}>>", {"mode": "FAILFAST"}
    )
    return json_arrays_df.union(json_lines_df).select(F.inline(documents))
