"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ridegap import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridegap-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that exists for the lifetime of the application."""
    return filesystem.make_temporary_folder(spark, get_shared_root(spark), label)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, write them to a shared Parquet table and return a scan of that table.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    the table's actual size, so a join broadcasts it only if it is under the session's threshold and
    shuffles it otherwise.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits. Intended for long-running jobs."""
    spark = rows.sparkSession
    with filesystem.short_lived_folder(spark, get_shared_root(spark), label) as folder:
        yield _store(rows, folder)
