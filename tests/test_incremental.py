"""Tests for stored tables and the batch jobs that incrementally merge data into them."""

from __future__ import annotations

from unittest import mock

import pytest

from ridegap import filesystem, workspace
from ridegap.jobs import feeds
from ridegap.jobs import trips as trip_jobs
from ridegap.operators.spatial import ZoneIndex
from ridegap.sources.stored_table import MAX_FOLDERS, StoredTable
from tests.builders import NOON, box, gtfs, polygons, table, write_trip_file
from tests.comparison import assert_rows
from tests.faults import Stopped, inject_commit_failure

ROWS_SCHEMA = "day bigint, name string"


def test_failed_write_preserves_last_commit(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(
        table(spark, ROWS_SCHEMA, [(1, "kept")]), {"step": 1}
    )
    with inject_commit_failure(1), pytest.raises(Stopped):
        StoredTable(spark, str(tmp_path)).replace(
            table(spark, ROWS_SCHEMA, [(2, "lost")]), {"step": 2}
        )
    reopened_table = StoredTable(spark, str(tmp_path))
    assert (reopened_table.read().collect(), reopened_table.progress) == (
        [(1, "kept")],
        {"step": 1},
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.replace(table(spark, ROWS_SCHEMA, [(1, "first")]))
    with pytest.raises(FileExistsError):
        second_writer.replace(table(spark, ROWS_SCHEMA, [(1, "second")]))


def test_partition_overwrite_preserves_unaffected_files_and_can_clear_partitions(
    spark, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path), "day")
    stored_table.replace(table(spark, ROWS_SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    initial_files = set(stored_table.read().inputFiles())
    stored_table.replace_groups(
        table(spark, ROWS_SCHEMA, [(1, "new")]),
        table(spark, "day bigint", [(1,), (2,)]),
    )
    assert_rows(stored_table.read(), [(1, "new"), (3, "c")])
    assert len(initial_files & set(stored_table.read().inputFiles())) == 1
    assert [folder[-6:] for folder in stored_table.unused_folders()] == [
        "part=1",
        "part=2",
    ]
    stored_table.replace(table(spark, ROWS_SCHEMA, []))
    assert stored_table.read().collect() == []


@pytest.mark.parametrize("stopped_commit", [1, 2])
def test_republished_trip_file_replaces_old_rows_after_commit_failure(
    spark, tmp_path, caplog, stopped_commit
):
    landing_dir = tmp_path / "landing"
    store_dir = str(tmp_path / "store")
    retained_trip = (NOON, 1, 2, 1.0, 10.0)
    deleted_trip = (NOON, 1, 3, 1.0, 10.0)
    write_trip_file(
        landing_dir, "yellow_tripdata_2025-01.parquet", [retained_trip, deleted_trip]
    )
    write_trip_file(landing_dir, "yellow_tripdata_2025-02.parquet", [deleted_trip])
    write_trip_file(landing_dir, "fhvhv_tripdata_2025-01.parquet", [retained_trip])
    assert_rows(
        trip_jobs.merge_files(spark, str(landing_dir), store_dir),
        [(1, 2, 2, 2.0, 20.0, 2), (1, 3, 2, 2.0, 20.0, 2)],
    )

    write_trip_file(
        landing_dir,
        "yellow_tripdata_2025-01.parquet",
        [retained_trip, retained_trip, (NOON, None, 2, 1.0, 10.0)],
    )
    write_trip_file(landing_dir, "yellow_tripdata_2025-02.parquet", [])
    with inject_commit_failure(stopped_commit), pytest.raises(Stopped):
        trip_jobs.merge_files(spark, str(landing_dir), store_dir)
    caplog.set_level("INFO", "ridegap")
    for num_changed_files in (2, 0):
        assert_rows(
            trip_jobs.merge_files(spark, str(landing_dir), store_dir),
            [(1, 2, 3, 3.0, 30.0, 2)],
        )
        assert f"{num_changed_files} of 3 trip files" in caplog.messages[-1]


def test_feed_merge_replaces_route_zone_pairs_even_when_new_result_is_empty(
    spark, tmp_path
):
    index = ZoneIndex(
        polygons(
            spark,
            [
                (1, [[box(900_000, 0, 984_000, 1e6)]]),
                (2, [[box(985_000, 0, 2e6, 1e6)]]),
            ],
        )
    )

    def merge_feeds(*routes: tuple[str, str, str]):
        trips_df = gtfs(
            spark,
            "trips",
            "gtfs_source route_id trip_id shape_id",
            [(*route[:2], "t", "s") for route in routes],
        )
        vertices = [
            (feed, "s", n, lon, f"40.{n}") for feed, _, lon in routes for n in "56"
        ]
        shapes_df = gtfs(
            spark,
            "shapes",
            "gtfs_source shape_id shape_pt_sequence shape_pt_lon shape_pt_lat",
            vertices,
        )
        return feeds.merge_route_zones(trips_df, shapes_df, index, str(tmp_path))

    initial_files = merge_feeds(
        ("moved", "r", "-74.1"), ("gone", "r", "-74.1"), ("steady", "r", "-74.1")
    ).inputFiles()
    changes = [("moved", "r", "-73.9"), ("gone", "r", "10"), ("added", "q", "-73.9")]
    with inject_commit_failure(1), pytest.raises(Stopped):
        merge_feeds(*changes)
    assert_rows(
        merge_feeds(*changes),
        [("moved", "r", 2, 1), ("steady", "r", 1, 1), ("added", "q", 2, 1)],
    )
    final_files = merge_feeds(
        *((f"feed {i}", "r", "-74.1") for i in range(40))
    ).inputFiles()
    assert len(final_files) == 43 and len(set(initial_files) & set(final_files)) == 1


def test_groups_sharing_files_can_be_replaced_individually(spark, tmp_path):
    expected_by_day = {}

    def replace_and_verify(days: range, name: str | None) -> set[str]:
        updates_df = table(spark, ROWS_SCHEMA, [(day, name) for day in days if name])
        group_keys_df = table(spark, "day bigint", [(day,) for day in days])
        StoredTable(spark, str(tmp_path), "day").replace_groups(
            updates_df, group_keys_df
        )
        expected_by_day.update(dict.fromkeys(days, name))
        stored_df = StoredTable(spark, str(tmp_path)).read()
        assert_rows(stored_df, [row for row in expected_by_day.items() if row[1]])
        return set(stored_df.inputFiles())

    initial_files = replace_and_verify(range(300), "old")
    assert len(initial_files) == 3
    assert initial_files < replace_and_verify(range(1), "single")
    with inject_commit_failure(1), pytest.raises(Stopped):
        replace_and_verify(range(200), "lost")
    assert initial_files < replace_and_verify(range(150, 400), "new")
    assert not initial_files & replace_and_verify(range(1, 160), None)
    unused_dirs = StoredTable(spark, str(tmp_path)).unused_folders()
    assert len(unused_dirs) == 5 and all(
        any(d.removeprefix("file:") in file for d in unused_dirs)
        for file in initial_files
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    root = (
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    (checkpoint_dir,) = filesystem.glob(spark, root)
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        checkpoint_dir.path.removeprefix("file:") in file for file in files
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with workspace.materialized(spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3
    assert not any(filesystem.exists(spark, file) for file in numbers_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_root(session)


def test_append_compacts_partition_when_folder_limit_is_exceeded(spark, tmp_path):
    for i in range(MAX_FOLDERS + 2):
        StoredTable(spark, str(tmp_path)).append(spark.range(i, i + 1, numPartitions=1))
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (MAX_FOLDERS + 2, 2)


def test_merge_does_not_read_or_rewrite_contributions_from_other_files(spark, tmp_path):
    def write_and_merge(folder: str, month: int, fare: float):
        write_trip_file(
            tmp_path / folder,
            f"yellow_tripdata_{month}.parquet",
            [(NOON, 1, 2, 1.0, fare)],
        )
        return trip_jobs.merge_files(
            spark, str(tmp_path / folder), str(tmp_path / "store")
        )

    write_and_merge("first", 1, 10.0)
    # Corrupt the first file's contribution so that any attempt to read it fails.
    (contribution_file,) = (tmp_path / "store/contributions").rglob("part-*.parquet")
    contribution_file.write_bytes(b"spoilt")
    assert_rows(write_and_merge("second", 2, 5.0), [(1, 2, 2, 2.0, 15.0, 2)])
    assert_rows(write_and_merge("third", 2, 7.0), [(1, 2, 2, 2.0, 17.0, 2)])


@pytest.mark.parametrize("huge", [1e20, float("inf")])
def test_retracting_extreme_fare_preserves_precision_of_totals(spark, tmp_path, huge):
    write_trip_file(tmp_path, "yellow_tripdata_1.parquet", [(NOON, 1, 2, 1.0, 10.0)])
    for fare in (huge, 5.0):
        write_trip_file(
            tmp_path, "yellow_tripdata_2.parquet", [(NOON, 1, 2, 1.0, fare)]
        )
        totals_df = trip_jobs.merge_files(spark, str(tmp_path), str(tmp_path / "store"))
    assert_rows(totals_df, [(1, 2, 2, 2.0, 15.0, 2)])
