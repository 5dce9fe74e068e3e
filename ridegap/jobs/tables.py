"""Convert raw source files into the Parquet tables read by the analysis jobs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from ridegap.session import run_concurrently
from ridegap.sources.inputs import Inputs
from ridegap.sources.parquet import write_table
from ridegap.sources.schemas import GTFS_COLUMNS
from ridegap.sources.trips import FAMILIES


def build_tables(inputs: Inputs, folder: str) -> DataFrame:
    """Write trip, zone and GTFS data to Parquet as is, and return each table's ``row_count``."""
    inputs.check_all()
    raw_trips = inputs.raw_trips()
    tables = {
        family.file_prefix: raw_trips[family.service]
        for family in FAMILIES
        if family.service in raw_trips
    }
    for name, zones in (
        ("zone_lookup", inputs.lookup()),
        ("zone_polygons", inputs.polygons()),
    ):
        tables[name] = zones.withColumnRenamed("location_id", "locationid")
    tables |= {f"gtfs_{name}": inputs.gtfs(name) for name in GTFS_COLUMNS}

    def write_and_count(name: str) -> DataFrame:
        written_df = write_table(tables[name], f"{folder}/{name}.parquet")
        return written_df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            inputs.spark, (partial(write_and_count, name) for name in tables)
        ),
    )
