"""Tests that results are independent of input layout and Spark configuration."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridegap.plans.catalog import PLANS
from ridegap.session import overridden
from ridegap.study import Study
from tests.comparison import assert_same_rows, records

ALTERNATE_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module")
def rearranged_dir(village_dir, tmp_path_factory) -> str:
    """Copy the tables to part files in random row order, changing each ring's winding order and start vertex."""
    output_dir = tmp_path_factory.mktemp("rearranged")
    rng = random.Random(4)
    for path in (
        path
        for prefix in ("*_tripdata", "zone_", "gtfs_")
        for path in Path(village_dir).glob(f"{prefix}*")
    ):
        table = pq.read_table(path)
        rows = rng.sample(table.to_pylist(), table.num_rows)
        for row in rows:
            if "geometry" in row:
                row["geometry"] = [
                    [(ring[2:] + ring[1:3])[::-1] for ring in polygon]
                    for polygon in row["geometry"]
                ]
        (output_dir / path.name).mkdir()
        for part in range(4):
            pq.write_table(
                pa.Table.from_pylist(rows[part::4], table.schema),
                output_dir / path.name / f"{part}.parquet",
            )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "origin_zone_stats_trimmed",
        "route_zone_coverage",
        "zone_transit_status",
        "candidate_demand_profile",
        "zone_profile_clusters",
        "new_route_design",
    ],
)
def test_results_are_invariant_to_row_order_ring_winding_and_spark_conf(
    spark, village_dir, rearranged_dir, name
):
    expected = records(PLANS[name](spark, village_dir))
    with overridden(spark, ALTERNATE_SPARK_CONF):
        assert_same_rows(records(PLANS[name](spark, rearranged_dir)), expected)


@pytest.mark.parametrize("origin_id", [132, 243])
def test_transit_status_trip_counts_sum_to_origin_total(spark, village_dir, origin_id):
    study = Study.of_tables(spark, village_dir, origin_id)
    assert (
        sum(row.trip_count for row in study.transit_status.collect())
        == study.origin_trips.count()
        > 0
    )
