"""Test that streaming jobs match batch results regardless of arrival order or failure point."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridegap.errors import MalformedInputError, MissingColumnError
from ridegap.sources.inputs import RawFileInputs
from ridegap.sources.stored_table import StoredTable
from ridegap.streaming import demand, ingest
from ridegap.streaming.trip_stream import TripStream
from ridegap.study import Study
from tests.builders import table, write_files, write_trip_file
from tests.comparison import assert_rows
from tests.faults import inject_commit_failure

DST_GAP_HOUR = datetime(2025, 3, 9, 2)
JUNE = datetime(2025, 6, 1)
FAR_FUTURE = datetime(2031, 1, 1)

DUPLICATE_TRIP = (DST_GAP_HOUR.replace(minute=59), 132, 1, 2.0, 10.0)
INVALID_TRIP = (None, 132, 1, math.nan, None)
FILES = {
    "yellow_tripdata_2025-03.parquet": [
        DUPLICATE_TRIP,
        DUPLICATE_TRIP,
        INVALID_TRIP,
        (FAR_FUTURE, 132, 2, 1.0, 5.0),
    ],
    "yellow_tripdata_2025-06.parquet": [
        DUPLICATE_TRIP,
        INVALID_TRIP,
        (*DUPLICATE_TRIP[:4], -10.0),
        (JUNE, 7, 1, 1.0, 5.0),
    ],
    "yellow_tripdata_2025-07.parquet": [(None, 132, 2, 3.0, 5.0)],
    "fhvhv_tripdata_2025-03.parquet": [DUPLICATE_TRIP],
}

parametrize_failure_point = pytest.mark.parametrize("after_commit", [False, True])


@pytest.fixture
def stream(spark, tmp_path) -> TripStream:
    return TripStream(
        spark, str(tmp_path / "landing"), str(tmp_path / "store"), files_per_batch=1
    )


def run_with_failure_and_restart(start_query, tmp_path, after_commit: bool) -> None:
    for name, rows in FILES.items():
        write_trip_file(tmp_path / "landing", name, rows)
    with inject_commit_failure(2, after_commit), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


@parametrize_failure_point
def test_destination_stats_count_each_row_exactly_once(
    spark, stream, tmp_path, after_commit
):
    write_files(tmp_path, {"zones.csv": "LocationID,Borough,Zone\n1,Town,One\n"})
    study = Study(RawFileInputs(spark, lookup_path=str(tmp_path / "zones.csv")))
    run_with_failure_and_restart(
        lambda: demand.start_destination_stats_query(stream, study),
        tmp_path,
        after_commit,
    )
    assert_rows(
        stream.result(),
        [
            (1, "One", "Town", 4, 2.0, 8.0, 10.0, 40.0),
            (2, None, None, 2, 2.0, 4.0, 5.0, 10.0),
        ],
    )


@parametrize_failure_point
def test_late_rows_update_their_event_time_hour(stream, tmp_path, after_commit):
    run_with_failure_and_restart(
        lambda: demand.follow_hourly_pickups(stream), tmp_path, after_commit
    )
    assert_rows(
        stream.result(),
        [
            (132, DST_GAP_HOUR, 4, 3, 40.0),
            (132, FAR_FUTURE, 1, 1, 5.0),
            (7, JUNE, 1, 1, 5.0),
        ],
    )


@parametrize_failure_point
def test_ingest_deduplicates_trips_across_restarts(stream, tmp_path, after_commit):
    run_with_failure_and_restart(
        lambda: ingest.follow_trips(stream), tmp_path, after_commit
    )
    assert_rows(
        ingest.count_trips_per_day(stream.result()),
        [
            ("yellow", date(2025, 3, 9), 2, 1),
            ("yellow", date(2025, 6, 1), 1, 1),
            ("yellow", date(2031, 1, 1), 1, 1),
            ("yellow", None, 2, 1),
            ("hvfhv", date(2025, 3, 9), 1, 1),
        ],
    )


def test_file_with_old_mtime_updates_top_candidates(spark, stream, tmp_path):
    coverage = demand.StaticCoverage(
        132,
        table(
            spark,
            "location_id bigint, zone string, borough string",
            [(1, "One", "Town"), (4, "N/A")],
        ),
        table(spark, "location_id bigint, bus_route_count bigint", [(3, 1)]),
        table(
            spark, "location_id bigint, has_subway boolean, station_count bigint", []
        ),
    )
    landing_dir = tmp_path / "landing"
    write_trip_file(
        landing_dir,
        "yellow_tripdata_1.parquet",
        [(JUNE, 132, zone, 1.0, 5.0) for zone in (1, 3, 3, 4, 4)],
    )
    demand.start_candidates_query(stream, coverage, top_n=1).awaitTermination()
    assert_rows(stream.result(), [(1, 1, "One", "Town", 1, 5.0)])

    write_trip_file(
        landing_dir, "yellow_tripdata_2.parquet", [(JUNE, 132, 2, 1.0, 8.0)] * 2
    )
    os.utime(landing_dir / "yellow_tripdata_2.parquet", (1e9, 1e9))
    demand.start_candidates_query(stream, coverage, top_n=1).awaitTermination()
    assert_rows(stream.result(), [(1, 2, None, None, 2, 8.0)])


def test_polling_query_ingests_new_files_while_running(spark, tmp_path):
    stream = TripStream(spark, str(tmp_path), str(tmp_path / "store"), poll_seconds=0)
    query = demand.follow_hourly_pickups(stream)
    try:
        for count, name in enumerate(
            ["yellow_tripdata_1.parquet", "fhvhv_tripdata_1.parquet"], start=1
        ):
            write_trip_file(tmp_path / "drafts", name, [DUPLICATE_TRIP])
            os.link(tmp_path / "drafts" / name, tmp_path / name)
            query.processAllAvailable()
            assert_rows(stream.result(), [(132, DST_GAP_HOUR, count, 1, 10.0 * count)])
    finally:
        query.stop()


@pytest.mark.parametrize("character", "{}[]*?\\")
def test_rejects_glob_characters_in_file_names_to_avoid_double_counting(
    stream, tmp_path, character
):
    write_trip_file(
        tmp_path / "landing",
        f"yellow_tripdata_2025{character}03.parquet",
        [DUPLICATE_TRIP],
    )
    with pytest.raises(MalformedInputError, match="yellow_tripdata_2025"):
        demand.follow_hourly_pickups(stream)


def test_rejects_file_missing_required_column_before_ingestion(stream, tmp_path):
    name = "yellow_tripdata_2025-03.parquet"
    write_trip_file(tmp_path / "landing", name, [DUPLICATE_TRIP])
    pq.write_table(
        pq.read_table(tmp_path / "landing" / name).drop_columns("fare_amount"),
        tmp_path / "landing" / name,
    )
    with pytest.raises(MissingColumnError, match="fare_amount"):
        demand.follow_hourly_pickups(stream)
    write_trip_file(tmp_path / "landing", name, [DUPLICATE_TRIP])
    demand.follow_hourly_pickups(stream).awaitTermination()
    assert_rows(stream.result(), [(132, DST_GAP_HOUR, 1, 1, 10.0)])


def test_rejects_existing_table_without_checkpoint(spark, stream):
    StoredTable(spark, stream.table_dir).replace(spark.range(1), {"batch_id": 5})
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        demand.follow_hourly_pickups(stream)


def test_deduplication_compares_all_columns_regardless_of_type(stream, tmp_path):
    columns_per_file = [
        {"passenger_count": [1, 1, 1], "VendorID": [1, 2, None]},
        {
            "passenger_count": [1.0, 1.5, math.nan],
            "vendorid": [2.0, 2.0, 2.0],
            "fee": [None, None, 0.5],
        },
        {"passenger_count": [1, 2, 2]},
    ]
    for i, columns in enumerate(columns_per_file):
        write_trip_file(
            tmp_path / "landing",
            f"yellow_tripdata_{i}.parquet",
            [DUPLICATE_TRIP] * 3,
            **columns,
        )
    ingest.follow_trips(stream).awaitTermination()
    assert stream.result().count() == 3 + 2 + 1


@pytest.mark.parametrize("follow", [ingest.follow_trips, demand.follow_hourly_pickups])
def test_late_row_updates_one_partition_and_restart_skips_processed_files(
    stream, tmp_path, follow
):
    trip_rows = [(JUNE.replace(day=day), 132, 1, 2.0, 10.0) for day in (1, 2)]
    write_trip_file(tmp_path / "landing", "yellow_tripdata_1.parquet", trip_rows)
    follow(stream).awaitTermination()

    # Corrupt the processed input file and the other day's partition so that reading either would fail.
    (other_partition_file,) = (tmp_path / "store").rglob("part=20250602/part-*.parquet")
    for file in (other_partition_file, tmp_path / "landing/yellow_tripdata_1.parquet"):
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_trip_file(
        tmp_path / "landing", "yellow_tripdata_2.parquet", [(JUNE, 7, 1, 2.0, 10.0)]
    )
    files_before = set(stream.result().inputFiles())
    follow(stream).awaitTermination()
    changed_files = files_before ^ set(stream.result().inputFiles())
    assert changed_files and all("part=20250601" in file for file in changed_files)
