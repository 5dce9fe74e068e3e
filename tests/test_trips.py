"""Tests for taxi trip validation, outlier trimming, aggregation and audits."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from fractions import Fraction
from unittest import mock

import pytest

from ridegap.operators import audits, demand, quantiles
from ridegap.operators import trips as cleaning
from ridegap.operators.quantiles import Quantile, exact_quantiles
from ridegap.sources import schemas
from tests.builders import NOON, box, polygons, table, trips
from tests.comparison import assert_rows
from tests.metrics import measure_query

LOOKUP_SCHEMA = "location_id bigint, zone string, borough string"


def test_only_complete_positive_trips_are_valid(spark):
    invalid_values = [None, math.nan, 0.0, -5.0]
    rows = (
        [(132, 1.0, 1.0), (None, 1.0, 1.0)]
        + [(1, v, 1.0) for v in invalid_values]
        + [(1, 1.0, v) for v in invalid_values]
    )
    trips_df = trips(spark, "do_location_id trip_distance fare_amount", rows)
    assert_rows(
        cleaning.valid_trips(trips_df).select("pu_location_id", "do_location_id"),
        [(132, 132)],
    )
    assert_rows(
        audits.get_invalid_trips(trips_df).groupBy("reason").count(),
        [("incomplete", 5), ("not_positive", 4)],
    )


def test_exact_quantiles_match_sorted_reference(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(1500)],
        "one bucket": [50 + rng.random() / 100 for _ in range(700)],
        "mostly equal": [64.0] * 300 + [1.0, 900.0],
        "signed": [rng.uniform(-9, 9) for _ in range(99)] + [0.0],
        "extreme": [5e-324, 1e308, math.inf, -math.inf],
        "single": [7.0],
    }
    fractions = [
        Fraction(0),
        Fraction(1, 100),
        Fraction(7, 100),
        Fraction(1, 2),
        Fraction(99, 100),
        Fraction(1),
    ]
    amounts_df = table(
        spark,
        "name string, amount double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    quantile_specs = {
        f"q{index}": Quantile("amount", fraction)
        for index, fraction in enumerate(fractions)
    }
    expected = [
        (
            name,
            *(
                sorted(values)[max(math.ceil(fraction * len(values)), 1) - 1]
                for fraction in fractions
            ),
        )
        for name, values in groups.items()
    ]
    assert sorted(
        map(
            tuple,
            exact_quantiles(
                amounts_df.repartition(5), ["name"], quantile_specs
            ).collect(),
        )
    ) == sorted(expected)


def test_trim_bounds_are_inclusive_and_per_service(spark):
    rows = [("yellow", float(n), float(1001 - n)) for n in range(1, 1001)] + [
        ("hvfhv", 9999.0, 9999.0)
    ]
    trips_df = trips(spark, "service_type trip_distance fare_amount", rows)
    bounds_df = cleaning.compute_quantile_bounds(trips_df, outlier_pct=1)
    assert_rows(
        bounds_df,
        [(132, "yellow", 10.0, 990.0, 10.0, 990.0), (132, "hvfhv", *[9999.0] * 4)],
    )
    trimmed_df = cleaning.trim_outliers(trips_df, bounds_df)
    assert_rows(
        trimmed_df.groupBy("service_type").count(), [("yellow", 980), ("hvfhv", 1)]
    )


@pytest.mark.parametrize("percent", [-1, 50, 120, math.nan])
def test_invalid_outlier_percent_raises(percent):
    with pytest.raises(ValueError, match="outlier percent"):
        cleaning.get_trim_fraction(percent)


@pytest.mark.parametrize("exact", [False, True])
def test_median_is_an_observed_fare_and_unmatched_zones_have_null_names(spark, exact):
    trips_df = trips(
        spark,
        "do_location_id fare_amount",
        [(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (9, 5.0)],
    )
    stats_df = demand.attach_zone_names(
        demand.compute_stats_with_median(trips_df, exact=exact),
        table(spark, LOOKUP_SCHEMA, [(1, "N/A")]),
    )
    assert_rows(
        stats_df,
        [
            (1, "N/A", None, 4, 2.0, 8.0, 2.5, 10.0, 2.0),
            (9, None, None, 1, 2.0, 2.0, 5.0, 5.0, 5.0),
        ],
    )


def test_origin_ranking_breaks_ties_by_lowest_id(spark):
    trips_df = trips(
        spark, "pu_location_id do_location_id", [(7, 5), (7, 3), (2, 9), (2, 9)]
    )
    ranked_df = demand.rank_origins(trips_df, table(spark, LOOKUP_SCHEMA, []))
    assert_rows(
        ranked_df, [(2, None, 1, 2, 0.5, 1, 9, 20.0), (7, None, 2, 2, 0.5, 2, 3, 20.0)]
    )


def test_operator_shares_group_null_operator_separately(spark):
    rows = [
        ("Uber", NOON),
        (None, NOON),
        ("Uber", datetime(2006, 1, 31)),
        ("Uber", None),
    ]
    shares_df = demand.compute_operator_shares(
        trips(spark, "operator pickup_datetime", rows)
    )
    assert_rows(
        shares_df.select("pickup_month", "operator", "trip_share"),
        [
            (date(2025, 3, 1), "Uber", 0.5),
            (date(2025, 3, 1), None, 0.5),
            (date(2006, 1, 1), "Uber", 1.0),
        ],
    )


def test_file_audit_compares_every_raw_column(spark):
    base_row = {
        "source_file": "f_2025-03",
        "pickup_datetime": NOON,
        "dolocationid": 1,
        "base_passenger_fare": 9.0,
    }
    rows = [
        base_row | {"trip_miles": 1.0, "hvfhs_license_num": "HV0003"},
        base_row | {"trip_miles": 1.0, "hvfhs_license_num": "Uber"},
        base_row | {"trip_miles": math.nan},
        base_row | {"trip_miles": math.nan},
        base_row | {"trip_miles": 0.0, "pickup_datetime": datetime(2025, 2, 28)},
        base_row | {"trip_miles": 1.0, "pickup_datetime": None},
    ]
    trips_df = cleaning.union_trips(
        {"hvfhv": table(spark, schemas.HVFHV_TRIPS_SCHEMA, rows)}
    )
    assert_rows(
        audits.audit_trip_files(trips_df), [("hvfhv", "f_2025-03", 6, 2, 1, 3, 2, 1)]
    )


def test_file_audit_shuffles_only_candidate_duplicates(spark):
    base_row = {
        "source_file": "f_2025-03",
        "pickup_datetime": NOON,
        "dolocationid": 1,
        "base_passenger_fare": 9.0,
    }
    rows = [base_row | {"trip_miles": float(miles)} for miles in range(5000)]
    rows += [
        rows[1],
        rows[1],
        rows[2] | {"tips": 1.0},
        rows[3] | {"source_file": "g"},
        base_row | {"trip_miles": -0.0},
    ]
    audit_df = audits.audit_trip_files(
        cleaning.union_trips({"hvfhv": table(spark, schemas.HVFHV_TRIPS_SCHEMA, rows)})
    )
    assert measure_query(audit_df, "shuffleRecordsWritten") < 500
    assert_rows(
        audit_df,
        [
            ("hvfhv", "f_2025-03", 5004, 0, 2, 5002, 0, 3),
            ("hvfhv", "g", 1, 0, 0, 1, 1, 0),
        ],
    )


def test_zone_audit_uses_null_safe_name_comparison(spark):
    lookup_df = table(
        spark,
        LOOKUP_SCHEMA,
        [(1, "Zone 1", "Town"), (2, "Zone 2", None), (3, None, None)],
    )
    polygons_df = polygons(
        spark, [(zone, [[box(0, 0, 1, 1)]]) for zone in (1, 1, 2, 4)]
    )
    trips_df = trips(spark, "pu_location_id do_location_id", [(1, 5), (None, 1)])
    assert_rows(
        audits.audit_zone_ids(trips_df, lookup_df, polygons_df),
        [
            (1, True, 2, 1, 1, False),
            (2, True, 1, 0, 0, True),
            (3, True, 0, 0, 0, False),
            (4, False, 1, 0, 0, False),
            (5, False, 0, 0, 1, False),
        ],
    )


def test_exact_quantiles_refine_high_cardinality_bucket_before_ranking(spark):
    fares = sorted(
        [10 + n * 1e-9 for n in range(4000)]
        + [10.2] * 900
        + [10.1 + n / 1e4 for n in range(100)]
    )
    fares_df = table(
        spark, "zone int, fare double", [(1, fare) for fare in fares] + [(2, 5.0)]
    )
    quantile_specs = {f"q{n}": Quantile("fare", Fraction(n, 10)) for n in (1, 5, 9)}
    with mock.patch.object(
        quantiles, "materialize", wraps=quantiles.materialize
    ) as materialize_spy:
        quantiles_df = exact_quantiles(
            fares_df, ["zone"], quantile_specs, values_per_task=50
        )
    assert sorted(quantiles_df.collect()) == [
        (1, fares[499], fares[2499], fares[4499]),
        (2, 5.0, 5.0, 5.0),
    ]
    assert all(
        row.value_count <= 50 or row.low == row.high
        for row in materialize_spy.call_args.args[0].collect()
    )
