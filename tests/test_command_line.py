"""End-to-end job tests, from raw input files to written output, for a synthetic town.

Five zones lie in a row from west to east: the airport, then 1 to 4. A bus runs from the airport
to zone 2, and there are subway stations in zones 2 and 3. Zone 4 has only a bus depot.
"""

from __future__ import annotations

import csv
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridegap import cli
from ridegap.errors import MissingColumnError
from ridegap.jobs import bus, full_study, subway
from ridegap.plans.gaps import transit_gap_candidates
from ridegap.sources.inputs import RawFileInputs
from ridegap.study import Study
from tests.builders import NOON, box, geojson_bytes, write_files, write_trip_file
from tests.comparison import assert_rows
from tests.faults import Stopped, inject_commit_failure

GAP_NAME = 'Żalmów, "Old" Wharf '
EXPECTED_TOTALS = (5, 15, 1, 3, 6, 2, 3, 5, 4, 1)
STAGES = ("demand", "routes", "stations", "candidates")


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("town")
    geometries = [
        {
            "type": "Polygon",
            "coordinates": [box(-74 + n / 10, 40.6, -73.9 + n / 10, 40.7)],
        }
        for n in range(5)
    ]
    features = [
        ({"LocationID": zone, "zone": f"Z{zone}"}, geometry)
        for zone, geometry in zip((132, 1, 2, 3, 4), geometries)
    ]
    write_files(
        data_dir,
        {
            "zones/zones.geojson": geojson_bytes(features),
            "trips/taxi_zone_lookup.csv": '"LocationID","Borough","Zone","service_zone"\n132,West,Airport,x\n'
            '1,West,One,x\n2,East,Two,x\n3,East,Three,x\n4,N/A,"Żalmów, ""Old"" Wharf ",x\n265,N/A,Outside of NYC,x\n',
            "bus/routes.txt": "route_short_name,route_id\nQ3,r\n",
            "bus/trips.txt": "route_id,trip_id,shape_id,service_id\nr,1,s,daily\nr,2,s,daily\n",
            "bus/stop_times.txt": "trip_id,stop_sequence,departure_time\n1,1,08:00:00\n2,1,08:30:00\n",
            "bus/shapes.txt": "shape_id,shape_pt_lon,shape_pt_lat,shape_pt_sequence\n"
            "s,-73.95,40.65,1\ns,n/a,40.65,2\ns,-73.75,40.65,3\n",
            "bus/stops.txt": "stop_id,stop_lat,stop_lon,location_type\ndepot,40.65,-73.55,1\n",
            "rail/stops.txt": "stop_id,stop_lat,stop_lon,location_type\n"
            "a,40.65,-73.75,1\naN,40.65,-73.75,\nb,40.65,-73.65,1\nc,40.66,-73.65,1\nd,unknown,-73.55,1\n",
        },
    )
    rides = [
        (NOON, 132, zone, 2.0, 10.0)
        for zone in (1, 2, 3, 4, 265)
        for _ in range(min(zone, 5))
    ]
    write_trip_file(data_dir / "trips", "yellow_tripdata_2025-03.parquet", rides[::2])
    write_trip_file(
        data_dir / "trips",
        "fhvhv_tripdata_2025-03.parquet",
        [*rides[1::2], (NOON, 1, 4, 2.0, 10.0)],
    )
    return data_dir


@pytest.fixture
def run(spark, town, tmp_path):
    """Return a CLI runner that expands ``in/`` to the town's data directory and ``out/`` to a fresh temp directory."""

    def run_command(command: str) -> None:
        cli.main(
            command.replace(" in/", f" {town}/")
            .replace(" out/", f" {tmp_path}/")
            .split()
        )

    return run_command


def read_csv(folder: Path) -> list[list[str]]:
    (part_file,) = folder.glob("part-*.csv")
    return list(csv.reader(part_file.read_text("utf-8").splitlines()))[1:]


def make_town_study(
    spark, town: Path, origin_id: int = 132, stops: str = "rail/stops.txt"
) -> Study:
    inputs = RawFileInputs(
        spark,
        trip_dir=f"{town}/trips",
        lookup_path=f"{town}/trips/taxi_zone_lookup.csv",
        zones_path=f"{town}/zones",
        feed_dirs=[f"{town}/bus"],
        stops_path=f"{town}/{stops}",
    )
    return Study(inputs, origin_id)


def test_gaps_and_map_consume_upstream_job_outputs(run, tmp_path, caplog):
    run("demand --data-dir in/trips --output out/demand")
    run("bus --gtfs in/bus --zones in/zones/zones.geojson --output out/routes")
    lookup_path = "in/trips/taxi_zone_lookup.csv"
    run(
        f"subway --stops in/rail/stops.txt --zones in/zones --lookup {lookup_path} --output out/stations"
    )
    input_args = "--demand-csv out/demand --routes-json out/routes"
    run(f"gaps {input_args} --stations-csv out/stations --output out/gaps")
    run(f"gaps {input_args} --top-n 3 --output out/bus-gaps")
    run(
        f"map {input_args} --stations-csv out/stations --zones in/zones --output out/map"
    )

    assert [row[0] for row in read_csv(tmp_path / "demand")] == [
        "265",
        "4",
        "3",
        "2",
        "1",
    ]
    assert [row[-1] for row in read_csv(tmp_path / "stations")] == [
        "0",
        "1",
        "2",
        "0",
        "0",
        "0",
    ]
    (part_file,) = (tmp_path / "routes").glob("part-*")
    assert json.loads(part_file.read_text()) == {
        "route_id": "r",
        "route_name": "Q3",
        "route_long_name": "",
        "agency": "",
        "gtfs_source": "bus",
        "covered_zones": [
            {"location_id": zone, "zone": f"Z{zone}", "borough": None}
            for zone in (1, 2, 132)
        ],
        "headway_min": {"peak": 30.0, "offpeak": None, "by_hour": {"8": 30.0}},
    }
    assert read_csv(tmp_path / "gaps/candidates") == [
        ["1", "4", GAP_NAME, "N/A", "4", "2.0", "10.0", "0"]
    ]
    coverage_classes = [row[0] for row in read_csv(tmp_path / "gaps/summary")]
    assert coverage_classes == ["gap", "subway_only", "bus_and_subway", "bus_only"]
    assert [row[1] for row in read_csv(tmp_path / "bus-gaps/candidates")] == ["4", "3"]
    assert len(list((tmp_path / "map").glob("layer=*"))) == 5
    for message in (
        "1 malformed shape rows",
        "routes=1",
        "stations=3, zones=6, covered_zones=2",
        "candidate 1: Żalmów",
    ):
        assert message in caplog.text


def test_origin_without_trips_writes_empty_result(run, tmp_path):
    run(
        "demand --data-dir in/trips --origin-id 77 --outlier-pct 1 --exact-median --output out/demand"
    )
    assert read_csv(tmp_path / "demand") == []


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("demand --data-dir in/bus", "no yellow_tripdata or fhvhv_tripdata files"),
        ("bus --gtfs in/bus --zones in/zones --strict", "1 malformed shape rows"),
        ("bus --gtfs in/rail --zones in/zones", "trips.txt"),
        ("bus --gtfs in/bus --zones in/bus", "no GeoJSON or shapefile boundaries"),
        (
            "subway --stops in/rail/stops.txt --zones in/zones --lookup in/nowhere.csv",
            "zone lookup not found",
        ),
        (
            "subway --stops in/rail/stops.txt --zones in/zones --lookup in/x --strict",
            "malformed coordinates",
        ),
        (
            "subway --stops in/bus/routes.txt --zones in/zones --lookup in/x",
            "lacks the column(s) stop_id",
        ),
    ],
)
def test_invalid_input_fails_job_before_writing(run, tmp_path, capsys, line, message):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{line} --output out/result")
    assert exc_info.value.code == 1
    assert message in capsys.readouterr().err
    assert not (tmp_path / "result").exists()


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("ingest-trips --data-dir in/trips --output out/x", "Uber"),
        (
            "audit-trips --data-dir in/trips --output out/x",
            "yellow_tripdata_2025-03.parquet",
        ),
        ("store-raw-trips --data-dir in/trips --output out/x", "timestamp_ntz"),
        ("reconcile-refunds --data-dir in/trips --output out/x", "20.0"),
        ("locate-boundaries --releases in/zones --output out/x", "feature_count"),
        ("trim-trips --data-dir in/trips --output out/x", "Uber"),
        ("merge-trips --data-dir in/trips --store out/x", "50.0"),
        ("ingest-feeds --gtfs in/bus --output out/x", "bus::r"),
        ("validate-feeds --gtfs in/bus in/rail --output out/x", "bad_position"),
        ("merge-feeds --gtfs in/bus --zones in/zones --store out/x", "132"),
        (
            "ingest-boundaries --releases in/zones --file-format geojson --output out/x",
            "Z132",
        ),
        (
            "merge-boundaries --releases in/zones --zones in/zones --store out/x",
            "file:",
        ),
        ("stream --keep hours --data-dir in/trips --store out/x", "150.0"),
    ],
)
def test_command_prints_result(run, capsys, line, shown):
    run(line)
    assert shown in capsys.readouterr().out


def test_out_of_range_outlier_pct_is_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("demand --data-dir in/trips --outlier-pct 50 --output out/demand")
    assert "at least 0 and below 50" in capsys.readouterr().err


def test_analyses_run_on_tables_built_from_raw_files(spark, run, tmp_path):
    input_args = "--data-dir in/trips --lookup in/trips/taxi_zone_lookup.csv --gtfs in/bus --stops in/rail/stops.txt"
    run(f"build-tables {input_args} --zones in/zones --output out/tables")
    run("analyse --name gap_study_run --tables out/tables --output out/totals")
    assert_rows(spark.read.parquet(str(tmp_path / "totals")), [EXPECTED_TOTALS])
    run("shuttles --tables out/tables --seats 3 --max-wait-min 5 --output out/buses")
    shuttles_df = spark.read.parquet(str(tmp_path / "buses"))
    assert_rows(
        shuttles_df,
        [
            (132, 4, 1, NOON, 3, 0.0, 30.0),
            (132, 4, 2, NOON.replace(minute=5), 1, 5.0, 10.0),
        ],
    )


def test_study_validates_all_inputs_before_writing(spark, town, tmp_path):
    with pytest.raises(FileNotFoundError, match="stop list"):
        full_study.run(make_town_study(spark, town, stops="nowhere.txt"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_study_restart_recomputes_only_incomplete_or_stale_stages(
    spark, town, tmp_path
):
    def list_part_files() -> dict:
        return {stage: sorted((tmp_path / stage).glob("part-*")) for stage in STAGES}

    def run_and_get_recomputed_stages(
        study: Study, expected_totals: tuple = EXPECTED_TOTALS
    ) -> list[str]:
        files_before = list_part_files()
        assert_rows(full_study.run(study, str(tmp_path)), [expected_totals])
        return [
            stage
            for stage, files in list_part_files().items()
            if files != files_before[stage]
        ]

    study = make_town_study(spark, town)
    with inject_commit_failure(2), pytest.raises(Stopped):
        full_study.run(study, str(tmp_path))
    (incomplete_stage,) = (
        stage
        for stage in STAGES[:3]
        if not (tmp_path / stage / full_study.SUCCESS_MARKER).exists()
    )
    assert run_and_get_recomputed_stages(study) == [incomplete_stage, "candidates"]
    assert run_and_get_recomputed_stages(study) == []

    list_part_files()["stations"][0].write_text("location_id")
    assert run_and_get_recomputed_stages(study) == ["stations", "candidates"]
    assert run_and_get_recomputed_stages(
        make_town_study(spark, town, origin_id=77), (0, 0, 0, 0, 6, 2, 3, 5, 0, 0)
    ) == list(STAGES)


def test_study_rerun_recomputes_stages_with_changed_input_files(spark, town, tmp_path):
    input_dir = shutil.copytree(town, tmp_path / "town")
    output_dir = tmp_path / "out"

    def run_and_get_recomputed_stages(expected_totals: tuple) -> set[str]:
        files_before = set(output_dir.glob("*/part-*"))
        assert_rows(
            full_study.run(make_town_study(spark, input_dir), str(output_dir)),
            [expected_totals],
        )
        return {
            part_file.parent.name
            for part_file in set(output_dir.glob("*/part-*")) - files_before
        }

    assert run_and_get_recomputed_stages(EXPECTED_TOTALS) == set(STAGES)
    write_trip_file(
        input_dir / "trips",
        "yellow_tripdata_2025-04.parquet",
        [(NOON, 132, 4, 2.0, 10.0)],
    )
    assert run_and_get_recomputed_stages((5, 16, *EXPECTED_TOTALS[2:])) == {
        "demand",
        "candidates",
    }
    assert run_and_get_recomputed_stages((5, 16, *EXPECTED_TOTALS[2:])) == set()
    write_files(input_dir, {"bus/agency.txt": "agency_name\nTown Buses\n"})
    assert run_and_get_recomputed_stages((5, 16, *EXPECTED_TOTALS[2:])) == {
        "routes",
        "candidates",
    }


REQUIRED_TIMETABLE_COLUMNS = {
    "trips": "trip_id route_id service_id shape_id",
    "shapes": "shape_id shape_pt_lon shape_pt_lat shape_pt_sequence",
    "stop_times": "trip_id departure_time stop_sequence",
    "routes": "route_id",
    "stops": "stop_id stop_lon stop_lat location_type",
}
REQUIRED_TABLE_COLUMNS = {
    f"gtfs_{name}": f"gtfs_source {columns}"
    for name, columns in REQUIRED_TIMETABLE_COLUMNS.items()
} | {
    "yellow_tripdata": "tpep_pickup_datetime pulocationid dolocationid trip_distance fare_amount",
    "fhvhv_tripdata": "hvfhs_license_num pickup_datetime pulocationid dolocationid trip_miles base_passenger_fare",
    "zone_lookup": "locationid zone borough",
    "zone_polygons": "objectid locationid geometry",
}


@pytest.mark.parametrize("name", REQUIRED_TIMETABLE_COLUMNS)
def test_reports_missing_feed_file_or_column_before_writing(
    spark, town, tmp_path, name
):
    file, job = (
        (f"rail/{name}.txt", subway.publish)
        if name == "stops"
        else (f"bus/{name}.txt", bus.publish)
    )
    input_dir = shutil.copytree(
        town, tmp_path / "town", ignore=shutil.ignore_patterns(f"{name}.txt")
    )
    with pytest.raises(FileNotFoundError, match=f"{name}.txt"):
        full_study.run(make_town_study(spark, input_dir), str(tmp_path / "out"))
    for column in REQUIRED_TIMETABLE_COLUMNS[name].split():
        (input_dir / file).write_text(
            (town / file).read_text().replace(column, "other_id")
        )
        with pytest.raises(
            MissingColumnError, match=f"{name}.txt lacks the column.* {column}"
        ):
            job(make_town_study(spark, input_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_bus_job_fails_when_one_feed_lacks_stop_times(spark, town, tmp_path):
    incomplete_feed = shutil.copytree(
        town / "bus",
        tmp_path / "partial",
        ignore=shutil.ignore_patterns("stop_times.txt"),
    )
    with pytest.raises(FileNotFoundError, match="feed partial has no stop_times.txt"):
        bus.run(
            spark,
            [f"{town}/bus", str(incomplete_feed)],
            f"{town}/zones",
            str(tmp_path / "out"),
        )


@pytest.mark.parametrize("name", REQUIRED_TABLE_COLUMNS)
def test_reports_missing_table_or_column_before_writing(
    spark, village_dir, tmp_path, name
):
    for other_table in REQUIRED_TABLE_COLUMNS.keys() - {name}:
        (tmp_path / f"{other_table}.parquet").symlink_to(
            f"{village_dir}/{other_table}.parquet"
        )
    if not name.endswith("tripdata"):
        with pytest.raises(FileNotFoundError, match=name):
            full_study.run(Study.of_tables(spark, str(tmp_path)), str(tmp_path / "out"))
    source_table = pq.read_table(f"{village_dir}/{name}.parquet")
    for column in REQUIRED_TABLE_COLUMNS[name].split():
        pq.write_table(source_table.drop_columns(column), tmp_path / f"{name}.parquet")
        with pytest.raises(
            MissingColumnError, match=f"{name}.parquet lacks the column.* {column}"
        ):
            full_study.run(Study.of_tables(spark, str(tmp_path)), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    if name not in ("gtfs_stop_times", "gtfs_routes"):
        with pytest.raises(MissingColumnError):
            transit_gap_candidates(spark, str(tmp_path))
