"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from ridegap.operators import schedule
from ridegap.operators.spatial import ZoneIndex
from ridegap.plans.catalog import PLANS
from ridegap.session import overridden
from ridegap.study import Study
from ridegap.workspace import materialize


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def study(spark, village_dir) -> Iterator[Study]:
    """Yield a study with automatic broadcast joins disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with overridden(spark, settings):
        yield Study.of_tables(spark, village_dir)


def test_trip_scans_push_down_origin_filter_and_prune_columns(study, capsys):
    scans = [
        line
        for line in get_executed_plan(study.demand, capsys).splitlines()
        if "_tripdata" in line
    ]
    assert len(scans) == 2
    for scan in scans:
        assert "EqualTo(pulocationid,132)" in scan
        assert scan.partition("ReadSchema")[2].count(",") == 3


def test_transit_status_scans_each_large_input_once(study, capsys):
    scanned_tables = re.findall(
        r"FileScan.*?(\w+)\.parquet", get_executed_plan(study.transit_status, capsys)
    )
    large_tables = sorted(
        name for name in scanned_tables if not name.startswith("zone_")
    )
    assert large_tables == [
        "fhvhv_tripdata",
        "gtfs_shapes",
        "gtfs_stops",
        "gtfs_trips",
        "yellow_tripdata",
    ]


def test_zone_index_is_broadcast_only_within_threshold(study, capsys):
    broadcast_index, shuffled_index = (
        ZoneIndex(study.polygons, max_broadcast_edges=limit)
        for limit in (1_000_000, 1_000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast_index.join_points_zones(study.stop_points), capsys
    )
    assert "Broadcast" not in get_executed_plan(
        shuffled_index.join_points_zones(study.stop_points), capsys
    )


def test_hot_trip_key_triggers_skew_join(spark, study, capsys):
    gtfs = study.inputs.gtfs
    hot_key_df = spark.range(100_000, numPartitions=8).selectExpr(
        "'feed' AS gtfs_source",
        "'hot' AS trip_id",
        "string(id) AS stop_id",
        "'08:00:00' AS departure_time",
    )
    stop_times_df = materialize(
        gtfs("stop_times").unionByName(hot_key_df, allowMissingColumns=True),
        "stop-times",
    )
    monday_df = schedule.get_stop_times_for_weekday(
        stop_times_df, gtfs("trips"), gtfs("calendar"), "monday"
    )
    size_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings = {f"spark.sql.adaptive.{name}": "64k" for name in size_keys}
    settings |= {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with overridden(spark, settings):
        assert "skew=true" in get_executed_plan(
            schedule.compute_stop_headways(monday_df), capsys
        )


@pytest.mark.usefixtures("study")
@pytest.mark.parametrize(
    "name",
    [
        "zone_transit_status",
        "route_zone_lengths",
        "bus_rail_transfers",
        "station_walk_coverage",
        "direct_bus_links",
        "route_parallel_demand",
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, village_dir, capsys, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow",
        get_executed_plan(PLANS[name](spark, village_dir), capsys),
    )


def test_origin_route_semi_join_precedes_first_departure_aggregation(study, capsys):
    plan = get_executed_plan(study.route_documents, capsys).splitlines()
    aggregate_index = max(
        n
        for n, line in enumerate(plan)
        if "partial_min(" in line and "departure_time" in line
    )
    scan_index = next(
        n
        for n, line in enumerate(plan)
        if n > aggregate_index and "gtfs_stop_times" in line
    )
    assert any("LeftSemi" in line for line in plan[aggregate_index:scan_index])
