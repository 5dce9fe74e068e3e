"""Test the readers and writers for trip files, GTFS feeds and results using synthetic files."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridegap.errors import MalformedInputError, MissingColumnError
from ridegap.jobs import feeds
from ridegap.jobs import trips as trip_jobs
from ridegap.sources import delimited, route_json, schemas
from ridegap.sources.gtfs import GtfsFeedReader
from ridegap.sources.inputs import RawFileInputs
from ridegap.study import Study
from tests.builders import NOON, table, write_files, write_trip_file
from tests.comparison import assert_rows, assert_same_rows, records

EDGE_CASE_STRINGS = [
    "a, b",
    'the "Old" one',
    " padded ",
    "N/A",
    "Żalmów 가온",
    "back\\slash\\",
    "two\nlines",
    "#5",
    "",
    None,
]


def make_trip_study(spark, folder) -> Study:
    return Study(RawFileInputs(spark, trip_dir=str(folder)))


def test_trip_reader_allows_mixed_id_widths_and_missing_service_type(spark, tmp_path):
    write_trip_file(
        tmp_path,
        "yellow_tripdata_2025-01.parquet",
        [(NOON, 1, 2, 3.0, 4.0)],
        pa.int32(),
    )
    write_trip_file(
        tmp_path, "yellow_tripdata_2025-02 [1+].parquet", [(NOON, 2**40, 2, 3.0, 4.0)]
    )
    write_trip_file(
        tmp_path, "green_tripdata_2025-01.parquet", [(NOON, 9, 9, 9.0, 9.0)]
    )
    assert_rows(
        make_trip_study(spark, tmp_path).all_trips.select(
            "source_file", "pickup_datetime", "pu_location_id"
        ),
        [
            ("yellow_tripdata_2025-01.parquet", NOON, 1),
            ("yellow_tripdata_2025-02 [1+].parquet", NOON, 2**40),
        ],
    )


def test_ingest_overwrites_previous_output(spark, tmp_path):
    write_trip_file(
        tmp_path / "in", "fhvhv_tripdata_2025-01.parquet", [(NOON, 1, None, -3.0, 4.0)]
    )
    for _ in range(2):
        output_df = trip_jobs.ingest(
            make_trip_study(spark, tmp_path / "in"), str(tmp_path / "out")
        )
    assert_rows(output_df, [("hvfhv", "Uber", NOON, 1, None, -3.0, 4.0)])


@pytest.mark.parametrize("output", ["", "in", "in/yellow_tripdata_2025-01.parquet"])
def test_job_does_not_overwrite_non_result_paths(spark, tmp_path, output):
    write_trip_file(
        tmp_path / "in", "yellow_tripdata_2025-01.parquet", [(NOON, 1, 2, 3.0, 4.0)]
    )
    with pytest.raises(FileExistsError):
        trip_jobs.ingest(
            make_trip_study(spark, tmp_path / "in"), str(tmp_path / output)
        )
    assert (tmp_path / "in/yellow_tripdata_2025-01.parquet").is_file()


def test_errors_identify_missing_trip_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="yellow_tripdata or fhvhv_tripdata"):
        trip_jobs.ingest(make_trip_study(spark, tmp_path), str(tmp_path / "out"))
    write_trip_file(
        tmp_path, "yellow_tripdata_2025-01.parquet", [(NOON, 1, 2, 3.0, 4.0)]
    )
    valid_table = pq.read_table(tmp_path / "yellow_tripdata_2025-01.parquet")
    pq.write_table(
        valid_table.drop_columns("fare_amount"),
        tmp_path / "yellow_tripdata_2025-02.parquet",
    )
    with pytest.raises(
        MissingColumnError, match="2025-02.parquet lacks the column.* fare_amount"
    ):
        trip_jobs.ingest(make_trip_study(spark, tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_trimmed_trips_are_partitioned_by_origin(spark, tmp_path):
    trip_rows = [(NOON, zone, 2, 3.0, 4.0) for zone in (1, 1, 7, None)]
    write_trip_file(tmp_path / "in", "yellow_tripdata_1.parquet", trip_rows)
    trip_jobs.trim_outliers(
        make_trip_study(spark, tmp_path / "in"), str(tmp_path / "out")
    )
    assert pq.read_table(tmp_path / "out/trips/pu_location_id=1").num_rows == 2
    assert pq.read_table(tmp_path / "out/bounds").num_rows == 2


def test_feed_columns_are_resolved_by_name(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "north/routes.txt": 'route_id,route_long_name,route_color\n1,"Ferry, ""Ø"" line",red\n\n 2 ,,\n3_id\n',
            "south side/routes.txt": '\N{BYTE ORDER MARK}"route_type", agency_id,route_id\r\n3,x,1\r\n3,x,1,extra\r\n',
            "south side/fare_rules.txt": "fare_id,route_id\n5,6\n",
        },
    )
    reader = GtfsFeedReader(spark, [str(tmp_path / "north"), str(tmp_path / "s*")])
    assert_rows(
        reader.table("routes"),
        [("north", "1", None, None, 'Ferry, "Ø" line', None)]
        + [("north", route_id, None, None, None, None) for route_id in (" 2 ", "3_id")]
        + [("south side", "1", "x", None, None, "3")] * 2,
    )
    assert reader.table("calendar").isEmpty()
    with pytest.raises(
        MissingColumnError, match="north/routes.txt lacks the column.* route_type"
    ):
        reader.require("routes", ["route_id", "route_type"])
    with pytest.raises(FileNotFoundError, match="shapes.txt"):
        reader.require("shapes", [])


def test_feed_reader_parses_multiline_quoted_values(spark, tmp_path):
    files = {
        "a/agency.txt": 'agency_name,agency_lang,\n"Two\nLines",en,\n"",,\n',
        "b/agency.txt": "agency_name,agency_lang\n#5,fr\n",
        "c/agency.txt": 'agency_name\r\n6" Wheels\r\nNext\r\n',
    }
    agencies_df = GtfsFeedReader(spark, [write_files(tmp_path, files)]).table("agency")
    assert_rows(
        agencies_df.select("gtfs_source", "agency_name", "agency_lang"),
        [("a", "Two\nLines", "en"), ("a", None, None), ("b", "#5", "fr")]
        + [("c", '6" Wheels', None), ("c", "Next", None)],
    )


def test_ingested_ids_are_namespaced_by_feed(spark, tmp_path):
    trips_csv = "trip_id,route_id,service_id\n1,r,s\n1,r,s\n2,,s\n"
    folder = write_files(
        tmp_path / "in", {"a/trips.txt": trips_csv, "b/trips.txt": trips_csv}
    )
    report_df = feeds.ingest(spark, [f"{folder}/*"], str(tmp_path / "out"))
    assert report_df.count() == 12
    assert_rows(
        report_df.filter("row_count > 0"),
        [(feed, "trips", 3, 2, f"{feed}::1", f"{feed}::2") for feed in "ab"],
    )
    output_df = spark.read.parquet(str(tmp_path / "out/trips")).filter(
        "gtfs_source = 'a'"
    )
    assert_rows(
        output_df.select("trip_id", "route_id", "service_id"),
        [("a::1", "a::r", "s")] * 2 + [("a::2", None, "s")],
    )


def test_strict_validation_writes_invalid_records_before_failing(spark, tmp_path):
    folder = write_files(
        tmp_path / "feed",
        {"stops.txt": "stop_id,stop_lat,stop_lon,location_type\nS,north,-74,1\n"},
    )
    with pytest.raises(
        MalformedInputError, match="stations with malformed coordinates"
    ):
        feeds.validate(
            RawFileInputs(spark, feed_dirs=[folder]), str(tmp_path / "out"), strict=True
        )
    (violation,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert violation[:3] == ("feed", "stops", "bad_position")
    assert json.loads(violation.record)["stop_lat"] == "north"


def test_csv_result_round_trips_as_single_sorted_file(spark, tmp_path):
    rows = [(i, text, 0.1 + i / 3) for i, text in enumerate(EDGE_CASE_STRINGS)]
    shuffled_df = table(spark, "id bigint, name string, fare double", rows).repartition(
        3
    )
    assert delimited.write_csv(shuffled_df, str(tmp_path), ["id"]).collect() == rows
    (part_file,) = tmp_path.glob("part-*.csv")
    assert part_file.read_text("utf-8").startswith('id,name,fare\n0,"a, b",0.1\n')


def test_result_csv_parses_mixed_case_booleans_and_custom_null_value(spark, tmp_path):
    text = "location_id,zone,borough,has_subway,station_count\n1,N/A,,True,2\n2,b,N/A,false,0\n"
    write_files(tmp_path, {"s.csv": text})
    default_df = delimited.scan_result_csv(
        spark, str(tmp_path / "s.csv"), schemas.STATION_RESULT_SCHEMA
    )
    assert_rows(default_df, [(1, "N/A", None, True, 2), (2, "b", "N/A", False, 0)])
    custom_null_df = delimited.scan_result_csv(
        spark, str(tmp_path / "s.csv"), schemas.STATION_RESULT_SCHEMA, null_value="N/A"
    )
    assert_rows(custom_null_df.select("zone", "borough"), [(None, None), ("b", None)])


def test_route_documents_round_trip_as_json_lines_and_arrays(spark, tmp_path):
    documents = [
        {
            "route_id": str(i),
            "route_name": text,
            "route_long_name": "",
            "agency": "[",
            "gtfs_source": "a",
            "covered_zones": [{"location_id": 1, "zone": text, "borough": None}],
            "headway_min": (
                {"peak": None, "offpeak": 7.5, "by_hour": {"5": 60.0}} if i else None
            ),
        }
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    route_json.write_route_json(
        table(spark, schemas.ROUTE_RESULT_SCHEMA, documents[5::-1]), str(tmp_path)
    )
    text = "".join(
        part_file.read_text("utf-8") for part_file in sorted(tmp_path.glob("part-*"))
    )
    assert "가온" in text
    assert [json.loads(line) for line in text.splitlines()] == documents[:6]

    array_files = {
        "in dented.json": json.dumps(documents[6:8], indent=2),
        "flat.json": json.dumps(documents[8:]),
    }
    write_files(tmp_path, array_files)
    assert_same_rows(
        records(route_json.scan_route_json(spark, str(tmp_path))), documents
    )


def test_padded_quoted_header_is_not_read_as_data(spark, tmp_path):
    text = 'route_id, "route_long_name","a, b",route_type\n1,Ferry,x,3\n'
    routes_df = GtfsFeedReader(
        spark, [write_files(tmp_path, {"a/routes.txt": text})]
    ).table("routes")
    assert_rows(
        routes_df.select("route_id", "route_long_name", "route_type"),
        [("1", "Ferry", "3")],
    )


def test_trip_schema_merge_preserves_all_columns(spark, tmp_path):
    trip = (NOON, 1, 2, 3.0, 4.0)
    write_trip_file(
        tmp_path,
        "yellow_tripdata_1.parquet",
        [trip] * 3,
        VendorID=[1, 2, 2],
        passenger_count=[1.5] * 3,
    )
    write_trip_file(
        tmp_path, "yellow_tripdata_2.parquet", [trip], pa.float64(), passenger_count=[2]
    )
    report_df = trip_jobs.store_raw(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(
        report_df.filter("column_name IN ('vendorid', 'passenger_count')").drop(
            "service_type", "source_file"
        ),
        [
            ("passenger_count", "double", "double", 3, 0, 4.5),
            ("passenger_count", "double", "bigint", 1, 0, 2.0),
            ("vendorid", "bigint", "bigint", 3, 0, 5.0),
            ("vendorid", "bigint", None, 1, 1, None),
        ],
    )
    study = make_trip_study(spark, tmp_path)
    assert_rows(
        trip_jobs.audit(study, str(tmp_path / "bad")).select(
            "row_count", "repeated_rows"
        ),
        [(3, 1), (1, 0)],
    )
    assert dict(study.all_trips.dtypes)["pu_location_id"] == "bigint"


def test_audit_quarantines_invalid_rows_with_source_file_and_reason(spark, tmp_path):
    name = "fhvhv_tripdata_2025-03.parquet"
    trip_rows = [
        (NOON, 1, 2, 3.0, 4.0),
        (NOON, 2, None, 3.0, -4.0),
        (NOON, 3, 2, float("nan"), 4.0),
    ]
    write_trip_file(tmp_path, name, [*trip_rows, *[(NOON, 4, 2, 3.0, 0.0)] * 2])
    trip_jobs.audit(make_trip_study(spark, tmp_path), str(tmp_path / "bad"))
    quarantine_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "pu_location_id", "source_file", "reason"
    )
    assert_rows(
        quarantine_df,
        [
            (2, name, "incomplete"),
            (3, name, "incomplete"),
            *[(4, name, "not_positive")] * 2,
        ],
    )


def test_refund_cancels_only_matching_charge(spark, tmp_path):
    charge = (NOON, 1, 2, 3.0, 10.0)
    refund = (NOON, 1, 2, 3.0, -10.0)
    other_charge = (NOON, 1, 2, 3.0, 7.0)
    write_trip_file(
        tmp_path,
        "yellow_tripdata_1.parquet",
        [charge, charge, charge, other_charge],
        VendorID=[1, 1, 2, None],
    )
    write_trip_file(
        tmp_path, "yellow_tripdata_2.parquet", [refund] * 4, VendorID=[1, 1, 3, 3]
    )
    reconciled_df = trip_jobs.reconcile_refunds(
        make_trip_study(spark, tmp_path), str(tmp_path / "out")
    )
    assert_rows(reconciled_df, [(1, 2, 4, 1, 1, 2, 10.0, 17.0)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select("vendorid", "fare_amount"),
        [(3, -10.0)],
    )


def test_unclosed_quote_is_detected_only_at_field_start(spark):
    complete_lines = [
        "a,b",
        '6" Wheels,x',
        '"a, ""b""",c',
        '"",""',
        '"a"b"c,',
        '"x",' * 20_000,
    ]
    unclosed_lines = ['a,"b', '"a"",', '"a","', 'a"b,"c']
    lines_df = table(
        spark, "value string", [(line,) for line in complete_lines + unclosed_lines]
    )
    assert [
        row.value for row in lines_df.filter(delimited.HAS_UNCLOSED_QUOTE).collect()
    ] == unclosed_lines
