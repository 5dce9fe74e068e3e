"""Write Parquet tables in overwrite mode."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridegap import filesystem


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it.

    With ``partition_by``, each value gets a directory that can be read independently. Repartition by
    that column first, or every task writes a file to every partition directory.
    """
    filesystem.require_replaceable(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
