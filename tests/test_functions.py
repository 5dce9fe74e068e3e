"""Tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridegap.functions import clock, labels, parsing, projection
from ridegap.functions.geometry import GEOMETRY_TYPE
from tests.builders import box, project, table
from tests.comparison import assert_rows


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    input_df = table(spark, f"value {data_type}", [(value,) for value in cases])
    assert_rows(input_df.select("value", expression), list(cases.items()))


def test_lenient_cast_accepts_only_finite_decimals(spark):
    valid = {"3": 3.0, " 3.0 ": 3.0, "-.5": -0.5, "+7.": 7.0, "1e2": 100.0}
    invalid = dict.fromkeys(
        [
            "",
            "x",
            "3a",
            "1d",
            "0x1p3",
            "NaN",
            "Infinity",
            "1e999",
            "4,5",
            "3\n",
            "\t3",
            None,
        ]
    )
    assert_expression_results(
        spark, parsing.cast_lenient(F.col("value")), valid | invalid
    )


def test_strict_cast_error_includes_malformed_value(spark):
    assert_expression_results(
        spark, parsing.cast_strict(F.col("value")), {"2.5": 2.5, None: None}
    )
    with pytest.raises(PySparkException, match="not a number: 3a"):
        assert_expression_results(
            spark, parsing.cast_strict(F.col("value")), {"3a": None}
        )


def test_gtfs_hour_wraps_at_midnight_and_returns_null_for_malformed_input(spark):
    valid = {
        "25:30:00": 1,
        "7:05": 7,
        " 08 :00": 8,
        "9": 9,
        "-1:00": 23,
        "+24:00": 0,
        f"{10**25}:00": 16,
    }
    assert_expression_results(
        spark,
        parsing.gtfs_hour(F.col("value")),
        valid | dict.fromkeys(["8.15", ":15:00", "noon", "", None]),
    )


def test_service_time_validates_format_and_allows_hours_past_midnight(spark):
    time_col = F.col("value")
    valid = {"00:00:00": 0, "7:05:09": 25509, " 25:00:01 ": 90001}
    invalid = dict.fromkeys(["7:05", "07:60:00", "07:00:60", "100:00:00", None])
    assert_expression_results(
        spark,
        F.when(parsing.is_service_time(time_col), parsing.service_second(time_col)),
        valid | invalid,
    )


def test_service_date_returns_null_for_invalid_dates(spark):
    invalid = dict.fromkeys(
        ["20250229", "2025-01-01", "2025011", " 20250101", "00000101", None]
    )
    assert_expression_results(
        spark,
        parsing.service_date(F.col("value")),
        {"20240229": date(2024, 2, 29)} | invalid,
    )


def test_namespaced_id_round_trip(spark):
    _, raw_id = parsing.split_namespaced_id(
        parsing.namespaced_id(F.lit("feed"), F.col("value"))
    )
    assert_expression_results(
        spark, raw_id, {"Q3": "Q3", "a::b": "a::b", "": "", None: None}
    )


def test_operator_codes_match_exactly(spark):
    cases = {
        "HV0003": "Uber",
        "HV0005": "Lyft",
        "HV0006": "HV0006",
        "hv0003": "hv0003",
        "HV0005 ": "HV0005 ",
    }
    assert_expression_results(
        spark, labels.decode_operator("value"), cases | {None: None}
    )


def test_timestamp_functions_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    timestamps_df = table(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2025, 3, 9, 1, 59, 30, 600_000), dst_gap_time)],
    )
    exprs = (
        clock.hour_start("b"),
        clock.month_start("b"),
        clock.day_of_week("b"),
        clock.minutes_between("a", "b"),
    )
    assert_rows(
        timestamps_df.select(*exprs),
        [(datetime(2025, 3, 9, 2), date(2025, 3, 1), 7, 30.49)],
    )


def test_projection_has_expected_origin_and_central_meridian(spark):
    coords_df = table(
        spark, "lon double, lat double", [(-74.0, 40 + 10 / 60), (-74.0, 40.7)]
    )
    origin, north = coords_df.withColumns(projection.to_plane("lon", "lat")).collect()
    assert origin.x == north.x == 984250
    assert origin.y == pytest.approx(0, abs=1e-6)


def test_projection_matches_reference_formula_for_distant_coordinates(spark):
    coords = [(-73.78, 40.64), (0.0, 0.0), (40.7, -74.0), (-180.0, 89.9)]
    projected_df = table(spark, "lon double, lat double", coords).withColumns(
        projection.to_plane("lon", "lat")
    )
    assert_rows(projected_df, [(*point, *project(*point)) for point in coords])


def test_geometry_projection_round_trip(spark):
    ring = box(-74.25, 40.5, -73.700001, 40.9)
    geometry_df = table(spark, f"geometry {GEOMETRY_TYPE}", [([[ring]],)])
    projected_df = geometry_df.select(
        projection.geometry_to_plane("geometry").alias("geometry")
    )
    assert projected_df.select(projection.geometry_to_positions("geometry")).first()[
        0
    ] == [[list(map(list, ring))]]


def test_is_valid_position_rejects_invalid_coordinates(spark):
    valid = [("0.0", "0.0"), (" -180 ", "-89.9"), ("180", "40")]
    invalid = [
        ("-74", "90"),
        ("180.1", "40"),
        ("NaN", "40"),
        ("73.9W", "40"),
        (None, "40"),
    ]
    coords_df = table(spark, "lon string, lat string", valid + invalid)
    assert_rows(
        coords_df.filter(projection.is_valid_position(F.col("lon"), F.col("lat"))),
        valid,
    )
