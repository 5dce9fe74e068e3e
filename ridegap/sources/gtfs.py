"""Read GTFS feed directories.

Spark binds CSV columns by position, but column order varies between feeds. Reading each feed
separately would make the query plan grow with the number of feeds. Instead, all files are read
by position in a single scan and joined with their headers to resolve column positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridegap import filesystem
from ridegap.functions.parsing import unescape_path
from ridegap.session import DEFAULT_SPARK_CONF, overridden
from ridegap.sources import schemas
from ridegap.sources.delimited import CSV_OPTIONS, HAS_UNCLOSED_QUOTE
from ridegap.workspace import materialize

# Matches FEED/TABLE.txt, either a single file or a directory of part files that each have a header.
_FEED_FILE_PATTERN = r"/([^/]+)/([a-z_]+)\.txt(?:/[^/]+)?$"

# Every header contains one of these substrings and data rows rarely do, which narrows the search for the first line.
_IS_HEADER_CANDIDATE = "file_block_start = 0 AND (contains(value, '_id') OR contains(value, 'agency_name'))"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SMALL_FILE_CONF = {
    _LISTING_PARALLELISM_KEY: DEFAULT_SPARK_CONF[_LISTING_PARALLELISM_KEY],
    "spark.sql.files.openCostInBytes": "256k",
}


def use_small_file_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list and read hundreds of small feeds per task. Explicit settings are kept.

    By default, Spark starts one task per directory it lists and one per 32 files it reads.
    """
    overrides = {
        key: value
        for key, value in _SMALL_FILE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    return overridden(spark, overrides)


class GtfsFeedReader:
    """Read multiple feeds into one DataFrame of string columns per GTFS table.

    ``folders`` accepts feed directories, glob patterns or parent directories. Each feed is identified
    by its directory name. Files are split across tasks unless they contain multiline values.
    """

    def __init__(self, spark: SparkSession, folders: Sequence[str]):
        if not folders:
            raise FileNotFoundError("no feed folders were given")
        self._spark = spark
        self._paths = sorted(
            {
                path
                for folder in folders
                for path in filesystem.find(spark, folder, "feed folder")
            }
        )
        with use_small_file_conf(spark):
            self._lines = spark.read.text(
                self._paths, recursiveFileLookup=True
            ).selectExpr(
                "_metadata.file_path",
                "_metadata.file_size",
                "_metadata.file_block_start",
                "value",
            )

    @cached_property
    def _files(self) -> DataFrame:
        """Per-file metadata: feed, table, size, header (``first_line``) and multiline flag (``spans_lines``)."""
        candidate_lines_df = self._lines.filter(
            f"{_IS_HEADER_CANDIDATE} OR {HAS_UNCLOSED_QUOTE}"
        )
        files_df = (
            candidate_lines_df.withColumn("line_no", F.monotonically_increasing_id())
            .groupBy("file_path", "file_size")
            .agg(
                F.expr(
                    f"min_by(value, line_no) FILTER (WHERE {_IS_HEADER_CANDIDATE}) AS first_line"
                ),
                F.expr(f"any({HAS_UNCLOSED_QUOTE}) AS spans_lines"),
            )
        )
        metadata_df = files_df.select(
            "*",
            unescape_path(F.regexp_extract("file_path", _FEED_FILE_PATTERN, 1)).alias(
                "gtfs_source"
            ),
            F.regexp_extract("file_path", _FEED_FILE_PATTERN, 2).alias("table_name"),
        )
        with use_small_file_conf(self._spark):
            return materialize(
                metadata_df.filter("first_line IS NOT NULL"), "feed-files"
            )

    @cached_property
    def _tables(self) -> dict[str, Row]:
        """Statistics for each table found in any feed: maximum header ``width`` and largest multiline file size."""
        stats_df = (
            self._files.filter(F.col("table_name").isin(*schemas.GTFS_COLUMNS))
            .groupBy("table_name")
            .agg(
                F.expr("max(size(split(first_line, ','))) AS width"),
                F.expr("max(file_size) FILTER (WHERE spans_lines) AS multiline_size"),
            )
        )
        return {row.table_name: row for row in stats_df.collect()}

    def _slots(self, table: str) -> list[str]:
        return [
            f"c{index}"
            for index in range(self._tables[table].width if self.has(table) else 1)
        ]

    def _positional(self, table: str) -> str:
        return ", ".join(f"{column} string" for column in self._slots(table))

    def _with_fields(self, df: DataFrame, line_column: str, table: str) -> DataFrame:
        """Replace a column of CSV lines with a ``fields`` array. Headers and rows share this parser for consistency."""
        parsed_df = df.select(
            "*",
            F.inline(
                F.array(F.from_csv(line_column, self._positional(table), CSV_OPTIONS))
            ),
        )
        return parsed_df.select(
            *df.drop(line_column).columns, F.array(*self._slots(table)).alias("fields")
        )

    def _headers(self, table: str) -> DataFrame:
        """Return a table's files with their raw ``header`` fields and trimmed column ``names``."""
        files_df = self._with_fields(
            self._files.filter(F.col("table_name") == table), "first_line", table
        )
        column_names = F.transform("fields", lambda field: F.btrim(field, F.lit(' "')))
        return files_df.withColumn("names", column_names).withColumnRenamed(
            "fields", "header"
        )

    def _records(self, table: str) -> DataFrame:
        """Return ``file_path`` and ``fields`` for all records, including headers, with the read mode in ``spans_lines``.

        A later join with the file metadata selects the correct mode. Only files that may be multiline are read whole.
        """
        is_table_file = F.col("file_path").contains(f"/{table}.txt")
        lines_df = (
            self._lines.filter(is_table_file)
            .filter("trim(value) != ''")
            .select("file_path", "value")
        )
        records_df = self._with_fields(lines_df, "value", table).withColumn(
            "spans_lines", F.lit(False)
        )
        if self.has(table) and (
            max_multiline_size := self._tables[table].multiline_size
        ):
            reader = self._spark.read.schema(self._positional(table)).options(
                recursiveFileLookup=True, **CSV_OPTIONS
            )
            csv_df = reader.csv(self._paths, multiLine=True).filter(
                F.col("_metadata.file_size") <= max_multiline_size
            )
            multiline_df = csv_df.select(
                "_metadata.file_path", F.array(*self._slots(table)), F.lit(True)
            )
            records_df = records_df.union(multiline_df.filter(is_table_file))
        return records_df

    def names(self) -> DataFrame:
        """Return the ``gtfs_source`` of every feed with at least one file, including header-only files."""
        return self._files.select("gtfs_source").distinct()

    def has(self, table: str) -> bool:
        """Return whether any feed has a file with a header for this table."""
        return table in self._tables

    def require(
        self, table: str, columns: Sequence[str], in_any: Sequence[str] = ()
    ) -> None:
        """Raise if no feed has the table, any file lacks one of ``columns``, or all files lack one of ``in_any``."""
        if not self.has(table):
            raise FileNotFoundError(
                f"none of the feeds has a {table}.txt with a header"
            )
        headers_df = self._headers(table)
        has_missing_columns = F.size(F.array_except(F.lit(list(columns)), "names")) > 0
        for file in headers_df.filter(has_missing_columns).take(1):
            schemas.require_columns(filter(None, file.names), columns, file.file_path)
        present_columns = [
            name
            for name in in_any
            if headers_df.filter(F.array_contains("names", name)).head()
        ]
        schemas.require_columns(present_columns, in_any, f"every {table}.txt")

    def require_together(self, tables: Sequence[str]) -> None:
        """Raise if a feed has some but not all of these tables."""
        files_by_feed = self._files.filter(F.col("table_name").isin(*tables)).groupBy(
            "gtfs_source"
        )
        missing_tables = F.array_except(
            F.lit(list(tables)), F.collect_set("table_name")
        ).alias("absent")
        for feed, names in (
            files_by_feed.agg(missing_tables).filter("size(absent) > 0").take(1)
        ):
            raise FileNotFoundError(
                f"feed {feed} has no {' or '.join(f'{name}.txt' for name in names)}"
            )

    def table(self, table: str) -> DataFrame:
        """Read a table across all feeds. Empty fields and missing columns are null."""
        columns = schemas.GTFS_COLUMNS[table]
        positions_df = self._headers(table).selectExpr(
            "file_path",
            "spans_lines",
            "header",
            "gtfs_source",
            *(
                f"CAST(array_position(names, '{name}') AS INT) - 1 AS {name}_at"
                for name in columns
            ),
        )
        is_header = "fields[0] <=> header[0] AND fields <=> header"
        records_df = (
            self._records(table)
            .join(positions_df, ["file_path", "spans_lines"])
            .filter(f"NOT ({is_header})")
        )
        return records_df.selectExpr(
            "gtfs_source", *(f"get(fields, {name}_at) AS {name}" for name in columns)
        )
