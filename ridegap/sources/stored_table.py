"""Parquet tables with atomic commits for incremental jobs.

A job cannot overwrite a Parquet directory it is reading, and an interrupted overwrite loses data.
Each change is therefore written to a new directory, and a small JSON *commit* file, published last,
lists the table's active directories. If a run fails, the previous commit remains current.
Old directories are retained, and concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import uuid
from bisect import bisect
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegap import filesystem

# An append compacts any partition with this many directories to keep the commit file small.
MAX_FOLDERS = 16

# Small files carry high overhead. When a group replacement affects more partitions than this,
# roughly this many partitions share each new directory.
PARTITIONS_PER_FOLDER = 128
_SHARED_FOLDER_PREFIX = "data/shared-"


def partition_by_value(column: str) -> str:
    """Return a hash expression that assigns each distinct column value its own partition."""
    return f"xxhash64({column})"


def partition_by_day(column: str) -> str:
    """Return an expression that partitions by calendar day, with a separate partition for null timestamps."""
    return (
        f"coalesce(year({column}) * 10000L + month({column}) * 100 + day({column}), 0)"
    )


class StoredTable:
    """A versioned table that supports full and partition-level overwrites.

    :param partitioning: an integer SQL expression over the table's columns. Each commit lists its values.
        It is fixed by the first commit, so readers and later runs may omit it.
    """

    def __init__(self, spark: SparkSession, path: str, partitioning: str = "0"):
        self._spark = spark
        self._path = path
        self._commit = {
            "number": 0,
            "partitioning": partitioning,
            "folders": {},
            "progress": {},
        }
        if version := self._last_number():
            self._commit = self._load(version)

    def _commit_path(self, version: int) -> str:
        return f"{self._path}/commits/{version:012}.json"

    def _load(self, version: int) -> dict:
        return json.loads(filesystem.read_text(self._spark, self._commit_path(version)))

    def _last_number(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self._spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect(range(1, upper_bound), False, key=is_missing)

    @property
    def exists(self) -> bool:
        return self._commit["number"] > 0

    @property
    def progress(self) -> dict:
        """Progress metadata saved with the latest commit, such as the inputs already processed."""
        return self._commit["progress"]

    def read(self, beside: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partition values present in ``beside``."""
        if not self.exists:
            raise FileNotFoundError(f"nothing is stored at {self._path}")
        partitions = (
            self._commit["folders"] if beside is None else self._partitions_of(beside)
        )
        return self._read(partitions, StructType.fromJson(self._commit["schema"]))

    @property
    def number(self) -> int:
        """The latest commit version, or 0 if there are no commits."""
        return self._commit["number"]

    def go_back_to(self, version: int) -> None:
        """Use an earlier version's data as the base for reads and the next write."""
        self._commit = self._commit | {
            "folders": self._load(version)["folders"] if version else {}
        }

    def replace(self, df: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, self._commit["folders"], progress)

    def in_stored_partition(self) -> Column:
        """Return a predicate that checks whether a row belongs to an existing partition."""
        return F.expr(self._commit["partitioning"]).isin(
            [int(value) for value in self._commit["folders"]]
        )

    def append(self, df: DataFrame, progress: dict | None = None) -> None:
        """Append rows, compacting only the partitions fragmented by earlier appends."""
        fragmented_partitions = [
            value
            for value, folders in self._commit["folders"].items()
            if len(folders) >= MAX_FOLDERS
        ]
        self._write(
            (
                df.union(self._read(fragmented_partitions, df.schema))
                if fragmented_partitions
                else df
            ),
            fragmented_partitions,
            progress,
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: dict | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing_rows, changes_df)``."""
        partitions = self._partitions_of(changes_df)
        self._write(
            merge_fn(self._read(partitions, changes_df.schema), changes_df),
            partitions,
            progress,
        )

    def replace_groups(self, df: DataFrame, group_keys_df: DataFrame) -> None:
        """Replace each group in ``group_keys_df`` with its rows from ``df``, deleting groups that have none.

        Unaffected partitions are never rewritten, even if they share a directory with a replaced one.
        """
        partitions = self._partitions_of(group_keys_df)
        unchanged_df = self._read(partitions, df.schema).join(
            group_keys_df, group_keys_df.columns, "left_anti"
        )
        self._write(
            df.unionByName(unchanged_df),
            partitions,
            None,
            math.ceil(len(partitions) / PARTITIONS_PER_FOLDER),
        )

    def unused_folders(self) -> list[str]:
        """List directories used only by older commits or failed runs. They are safe to delete while no job is running."""
        active_folders = {
            folder for folders in self._commit["folders"].values() for folder in folders
        }
        all_paths = (
            entry.path
            for entry in filesystem.glob(self._spark, f"{self._path}/data/*/part=*")
        )
        return [
            path
            for path in all_paths
            if "/".join(path.split("/")[-3:]) not in active_folders
        ]

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            str(value)
            for (value,) in df.selectExpr(self._commit["partitioning"])
            .distinct()
            .collect()
        ]

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{folder}" for folder in dict.fromkeys(folders))
        )

    def _read(self, partitions: Iterable[str], schema: StructType) -> DataFrame:
        partition_folders = [
            (value, folder)
            for value in partitions
            for folder in self._commit["folders"].get(value, ())
        ]
        df = self._scan(
            (
                folder
                for _, folder in partition_folders
                if not folder.startswith(_SHARED_FOLDER_PREFIX)
            ),
            schema,
        )
        shared_entries = [
            {"value": int(value), "folder": folder}
            for value, folder in partition_folders
            if folder.startswith(_SHARED_FOLDER_PREFIX)
        ]
        if not shared_entries:
            return df
        # Shared directories may also contain unrequested or superseded partitions, so filter those out.
        requested_df = self._spark.createDataFrame(
            pa.Table.from_pylist(shared_entries)
        ).selectExpr("struct(value, folder) AS part")
        folder = (
            "substring_index(substring_index(_metadata.file_path, '/', -4), '/', 3)"
        )
        join_key = F.expr(
            f"struct(bigint({self._commit['partitioning']}) AS value, {folder} AS folder)"
        )
        shared_df = self._scan(
            (entry["folder"] for entry in shared_entries), schema
        ).withColumn("part", join_key)
        return df.unionByName(
            shared_df.join(requested_df, "part", "left_semi").drop("part")
        )

    def _store(self, df: DataFrame, num_shared_folders: int) -> list[tuple[str, str]]:
        """Write one directory per partition, or several shared ones, and return (partition, directory) pairs."""
        partition_value = F.expr(self._commit["partitioning"])
        is_shared = num_shared_folders > 1
        data_dir = (
            f"{_SHARED_FOLDER_PREFIX if is_shared else 'data/'}{uuid.uuid4().hex}"
        )
        folder_key = (
            F.pmod(F.xxhash64(partition_value), F.lit(num_shared_folders))
            if is_shared
            else partition_value
        )
        partitioned_df = df.withColumn("part", folder_key).hint("rebalance", "part")
        partitioned_df.write.parquet(f"{self._path}/{data_dir}", partitionBy="part")
        if is_shared:
            partition_buckets = (
                self._scan([data_dir], df.schema)
                .select(partition_value, folder_key)
                .distinct()
                .collect()
            )
            return [
                (str(partition), f"{data_dir}/part={bucket}")
                for partition, bucket in partition_buckets
            ]
        written_folders = filesystem.glob(
            self._spark, f"{self._path}/{data_dir}/part=*"
        )
        return [
            (folder.name.removeprefix("part="), f"{data_dir}/{folder.name}")
            for folder in written_folders
        ]

    def _write(
        self,
        df: DataFrame,
        replaced_partitions: Iterable[str],
        progress: dict | None,
        num_shared_folders: int = 0,
    ) -> None:
        dropped_partitions = set(replaced_partitions)
        folders = {
            value: paths
            for value, paths in self._commit["folders"].items()
            if value not in dropped_partitions
        }
        for value, folder in self._store(df, num_shared_folders):
            folders[value] = [*folders.get(value, ()), folder]
        commit = self._commit | {
            "number": self._commit["number"] + 1,
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "progress": self.progress if progress is None else progress,
        }
        filesystem.publish_text(
            self._spark,
            f"{self._path}/commits/{commit['number']:012}.json",
            json.dumps(commit),
        )
        self._commit = commit
