"""Tests for approximate aggregations against exact results and for models against holdout data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridegap.jobs import models as model_jobs
from ridegap.models import clustering, forecast, gravity, rides
from ridegap.operators import sketches
from ridegap.plans import coverage, demand, predictions, proposals
from ridegap.study import Study
from tests.builders import NOON, table, trips
from tests.comparison import assert_rows, fetch_sql_rows

FORECAST_FROM = predictions.FORECAST_FROM
DAILY_TRIPS_SCHEMA = "do_location_id bigint, pickup_date date, trip_count bigint"


def compute_rank_error(
    sorted_values: list[float], estimate: float, quantile: str
) -> int:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, f"{estimate} does not occur"
    target_rank = math.ceil(Fraction(quantile) * len(sorted_values))
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def pair_with_sql_rows(df, data_dir: str, query: str, num_key_cols: int) -> list[tuple]:
    """Pair each DataFrame row with its SQL result row, joining on the first ``num_key_cols`` columns."""
    expected_by_key = {
        tuple(row.values())[:num_key_cols]: row
        for row in fetch_sql_rows(data_dir, query)
    }
    actual_rows = df.collect()
    assert len(actual_rows) == len(expected_by_key)
    return [(row, expected_by_key[row[:num_key_cols]]) for row in actual_rows]


def assert_distinct_counts_are_close(pairs: list[tuple], column: str) -> None:
    errors = [
        (abs(row[column] - expected[column]), expected[column])
        for row, expected in pairs
    ]
    assert all(error <= max(0.2 * exact, 3) for error, exact in errors)
    assert np.mean([error <= max(0.05 * exact, 1) for error, exact in errors]) >= 0.95


def test_approx_outlier_bounds_are_within_one_percent_rank_error(spark, city_dir):
    query = """SELECT pu_location_id, service_type, list_sort(list(trip_distance)) AS distance,
                      list_sort(list(fare_amount)) AS fare
               FROM valid_trips WHERE pu_location_id IS NOT NULL GROUP BY ALL"""
    for row, exact in pair_with_sql_rows(
        demand.approx_outlier_bounds(spark, city_dir), city_dir, query, 2
    ):
        assert row.trip_count == len(exact["fare"])
        for measure in ("distance", "fare"):
            assert (
                compute_rank_error(exact[measure], row[f"{measure}_low"], "0.02")
                <= row.trip_count / 100 + 0.5
            )
            assert (
                compute_rank_error(exact[measure], row[f"{measure}_high"], "0.98")
                <= row.trip_count / 100 + 0.5
            )


def assert_fare_quantiles_are_close(row, fares: list[float]) -> None:
    assert row.trip_count == len(fares)
    for estimate, quantile in zip(row[3:], ("0.1", "0.5", "0.9")):
        assert (
            compute_rank_error(fares, estimate, quantile) <= len(fares) / 10_000 + 0.5
        )


def test_approx_fare_quantiles_are_within_rank_tolerance(spark, city_dir):
    query = """SELECT pu_location_id, do_location_id, list_sort(list(fare_amount)) AS fares
               FROM valid_trips WHERE pu_location_id IS NOT NULL GROUP BY ALL"""
    for row, exact in pair_with_sql_rows(
        demand.approx_od_fare_quantiles(spark, city_dir), city_dir, query, 2
    ):
        assert_fare_quantiles_are_close(row, exact["fares"])


def test_approx_fare_quantiles_stay_accurate_for_large_groups_across_partitions(spark):
    group_sizes = [*range(10, 1500, 10), 4999, 9000, 14_999, 24_000, 60_000, 400_000]
    fares_df = (
        table(spark, "do_location_id bigint", [(size,) for size in group_sizes])
        .selectExpr(
            "1 AS pu_location_id",
            "do_location_id",
            "explode(sequence(1, do_location_id)) AS fare_amount",
        )
        .repartition(13, "fare_amount")
    )
    for row in sketches.estimate_fare_quantiles(fares_df).collect():
        assert_fare_quantiles_are_close(row, range(1, row.do_location_id + 1))


def test_approx_active_hours_and_days_are_within_tolerance(spark, city_dir):
    query = """SELECT pu_location_id, do_location_id, count(*) AS trip_count,
                      count(DISTINCT date_trunc('hour', pickup_datetime)) AS active_hours,
                      count(DISTINCT pickup_datetime::DATE) AS active_days
               FROM valid_trips WHERE pu_location_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL"""
    pairs = pair_with_sql_rows(
        demand.approx_od_active_hours(spark, city_dir), city_dir, query, 2
    )
    assert all(row.trip_count == exact["trip_count"] for row, exact in pairs)
    assert_distinct_counts_are_close(pairs, "active_hours")
    assert_distinct_counts_are_close(pairs, "active_days")


def test_approx_bus_trips_per_zone_are_within_tolerance(spark, city_dir):
    query = """SELECT location_id, count(*) AS call_count, count(DISTINCT (gtfs_source, trip_id)) AS bus_trips,
                      count(DISTINCT (gtfs_source, stop_id)) AS served_stops
               FROM gtfs_stop_times JOIN stop_zones USING (gtfs_source, stop_id) GROUP BY ALL"""
    pairs = pair_with_sql_rows(
        coverage.approx_zone_bus_trips(spark, city_dir), city_dir, query, 1
    )
    assert all(
        row[name] == exact[name]
        for row, exact in pairs
        for name in ("call_count", "served_stops")
    )
    assert_distinct_counts_are_close(pairs, "bus_trips")


def check_clusters_and_get_inertia(
    assignments: list[tuple], num_clusters: int
) -> float:
    """Assert convergence for ``(zone, trips, features, cluster, center)`` rows and return the weighted inertia."""
    zones, weights, features, clusters, centers = map(np.array, zip(*assignments))
    assert len(set(clusters)) == num_clusters
    for cluster in set(clusters):
        mask = clusters == cluster
        assert cluster == zones[mask].min()
        assert np.allclose(
            centers[mask],
            np.average(features[mask], axis=0, weights=weights[mask]),
            rtol=1e-9,
        )
    distances = np.linalg.norm(features[:, None] - centers[None], axis=2)
    assert (distances.diagonal() <= distances.min(axis=1) + 1e-6).all()
    return weights @ distances.diagonal() ** 2


def test_gap_clusters_converge_with_low_inertia(spark, city_dir):
    pairs = pair_with_sql_rows(
        proposals.gap_demand_clusters(spark, city_dir),
        city_dir,
        "SELECT * FROM gap_zones",
        1,
    )
    assignments = [
        (*row[:2], (zone["x"], zone["y"]), row.cluster_id, row[3:])
        for row, zone in pairs
    ]
    weights = np.array([a[1] for a in assignments])
    coords = np.array([a[2] for a in assignments])
    single_cluster_inertia = weights @ (
        (coords - np.average(coords, axis=0, weights=weights)) ** 2
    ).sum(axis=1)
    assert (
        check_clusters_and_get_inertia(assignments, 5) <= 0.35 * single_cluster_inertia
    )


def test_hourly_profile_clusters_converge(spark, city_dir):
    query = """SELECT pu_location_id, list(hour(pickup_datetime)) AS hours
               FROM valid_trips WHERE pu_location_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL"""
    pairs = pair_with_sql_rows(
        predictions.zone_profile_clusters(spark, city_dir), city_dir, query, 1
    )
    for row, exact in pairs:
        assert row.hour_shares == [
            exact["hours"].count(hour) / row.trip_count for hour in range(24)
        ]
    check_clusters_and_get_inertia([row for row, _ in pairs], 4)


def test_clustering_ignores_row_order_and_caps_cluster_count_at_distinct_points(spark):
    schema = "location_id bigint, trip_count bigint, x double, y double"
    rng = random.Random(2)
    zones = [
        (zone, rng.randint(1, 3), rng.randint(0, 9), rng.randint(0, 9))
        for zone in range(40)
    ]
    expected = clustering.cluster_by_location(table(spark, schema, zones)).collect()
    assert_rows(
        clustering.cluster_by_location(
            table(spark, schema, zones[::-1]).repartition(7)
        ),
        expected,
    )

    clusters_df = clustering.cluster_by_location(
        table(spark, schema, [(5, 1, 0.1, 0), (3, 2, 0.1, 0), (4, 1, 9, 9)])
    )
    assert_rows(
        clusters_df.select("location_id", "cluster_id"), [(5, 3), (3, 3), (4, 4)]
    )
    assert clustering.cluster_by_location(table(spark, schema, [])).isEmpty()


@pytest.mark.parametrize(
    ("plan", "label", "kept", "allowed_share"),
    [
        (predictions.fare_model, "fare_amount", "true", 0.4),
        (
            predictions.trip_duration_model,
            "duration_min",
            "duration_min BETWEEN 1 AND 180",
            0.6,
        ),
    ],
)
def test_ride_models_beat_median_baseline_on_test_set(
    spark, city_dir, plan, label, kept, allowed_share
):
    scored_df = plan(spark, city_dir)
    columns = ", ".join(scored_df.columns[:-1])
    test_rows = fetch_sql_rows(
        city_dir,
        f"SELECT {columns} FROM valid_trips WHERE {kept} AND pickup_datetime >= '2025-11-01'",
    )
    train_rows = fetch_sql_rows(
        city_dir,
        f"SELECT {label} FROM valid_trips WHERE {kept} AND pickup_datetime < '2025-11-01'",
    )
    assert_rows(
        scored_df.drop(scored_df.columns[-1]),
        [tuple(row.values()) for row in test_rows],
    )

    rows = scored_df.collect()
    baseline = median(row[label] for row in train_rows)
    assert all(0 < row[-1] < math.inf for row in rows)
    median_abs_error = median(abs(row[label] - row[-1]) for row in rows)
    assert median_abs_error <= allowed_share * median(
        abs(row[label] - baseline) for row in rows
    )


def test_holdout_fares_do_not_leak_into_predictions(spark, village_dir, tmp_path):
    original_df = Study.of_tables(spark, village_dir).valid_trips
    altered_df = original_df.withColumn(
        "fare_amount", F.expr("if(pickup_datetime >= '2025-11-01', 999, fare_amount)")
    )
    original_run, altered_run = (
        model_jobs.train_and_score(
            rides.build_fare_task(df), predictions.TEST_FROM, str(tmp_path / name)
        )
        for name, df in (("real", original_df), ("altered", altered_df))
    )
    assert_rows(
        original_run.rows.drop("fare_amount"),
        altered_run.rows.drop("fare_amount").collect(),
    )


def test_saved_model_scores_unseen_trips_and_reports_error_metrics(spark, tmp_path):
    cutoff = datetime(2025, 11, 1)
    train_rows = [(NOON, "yellow", 1, 1.0, 10.0)] * 60 + [
        (NOON, "yellow", 2, 9.0, 50.0)
    ] * 40
    test_rows = [(cutoff, "yellow", 2, 9.0, 50.0)] * 2 + [
        (cutoff, None, None, 1e9, 10.0),
        (None, None, 1, 1.0, 5.0),
    ]
    columns = "pickup_datetime operator pu_location_id trip_distance fare_amount"
    task = rides.build_fare_task(trips(spark, columns, train_rows + test_rows))
    run = model_jobs.train_and_score(task, cutoff.date(), str(tmp_path))
    assert sorted(row.predicted_fare for row in run.rows.collect()) == pytest.approx(
        [10, 50, 50], rel=0.01
    )
    assert run.report == pytest.approx({"model": 0, "baseline": 40}, abs=0.1)


def test_forecast_beats_seasonal_naive_baseline(spark, city_dir):
    counts = defaultdict(int)
    query = """SELECT do_location_id, pickup_datetime::DATE AS day
               FROM valid_trips WHERE pu_location_id = 132 AND day IS NOT NULL"""
    for row in fetch_sql_rows(city_dir, query):
        counts[row["do_location_id"], (row["day"] - FORECAST_FROM).days] += 1
    train_zones = {zone for zone, day in counts if day < 0}
    trips_28d, trips_7d = (
        sum(count for (_, day), count in counts.items() if -window <= day < 0)
        for window in (28, 7)
    )
    weight = trips_7d / (trips_7d + forecast.SHRINKAGE_PRIOR_TRIPS)

    rows = predictions.destination_demand_forecast(spark, city_dir).collect()
    rows_by_key = {
        (row.do_location_id, (row.forecast_date - FORECAST_FROM).days): row
        for row in rows
    }
    assert len(rows) == len(rows_by_key) and rows_by_key.keys() == {
        (zone, day) for zone in train_zones for day in range(28)
    }
    assert all(
        row.actual_trips == counts[key] and row.forecast_trips >= 0
        for key, row in rows_by_key.items()
    )
    baseline_sse = sum(
        (counts[zone, day] - counts[zone, day % 7 - 7]) ** 2
        for zone, day in rows_by_key
    )
    assert (
        sum((row.actual_trips - row.forecast_trips) ** 2 for row in rows)
        <= baseline_sse
    )
    assert sum(row.forecast_trips for row in rows) == pytest.approx(
        weight * 4 * trips_7d + (1 - weight) * trips_28d
    )


def test_high_volume_forecast_is_robust_to_historical_demand_spikes(spark):
    rng = np.random.default_rng(1)
    offsets = np.arange(-337, 28)
    seasonality = 1 - 0.08 * np.cos((offsets - 40) * 2 * np.pi / 365)
    base_demand = (
        50_000
        * seasonality
        * np.array([1.05, 1.15, 0.6, 1.45, 1.25, 0.75, 0.75])[offsets % 7]
    )
    spike_factors = np.where(np.isin(offsets, [-130, -60, -19, -12]), 2.5, 1)
    counts = rng.poisson(np.outer(base_demand * spike_factors, [0.15] + [0.017] * 50))
    dates = [FORECAST_FROM + timedelta(int(offset)) for offset in offsets]
    rows = [(zone, dates[day], count) for (day, zone), count in np.ndenumerate(counts)]
    pdf = forecast.forecast_demand(
        table(spark, DAILY_TRIPS_SCHEMA, rows), FORECAST_FROM, 28
    ).toPandas()
    model_sse, baseline_sse = (
        ((pdf.actual_trips - pdf[name]) ** 2).sum()
        for name in ("forecast_trips", "baseline_trips")
    )
    assert model_sse <= 1.1 * baseline_sse


def test_future_data_does_not_leak_into_forecast(spark):
    history = [(1, FORECAST_FROM - timedelta(weeks=weeks), 3) for weeks in range(1, 5)]
    daily_df = table(
        spark,
        DAILY_TRIPS_SCHEMA,
        [*history, (1, FORECAST_FROM, 1000), (2, date(2028, 1, 1), 1000)],
    )
    forecast_df = forecast.forecast_demand(daily_df, FORECAST_FROM, 7).drop(
        "forecast_date"
    )
    assert_rows(forecast_df, [(1, 1000, 3.0, 3)] + [(1, 0, 0.0, 0)] * 6)


def test_gravity_fit_matches_newtons_method(spark, village_dir):
    centroids = {
        row["location_id"]: (row["x"], row["y"])
        for row in fetch_sql_rows(village_dir, "SELECT * FROM zone_centroids")
    }
    flows = defaultdict(int)
    pickups = defaultdict(int)
    dropoffs = defaultdict(int)
    for row in fetch_sql_rows(
        village_dir,
        "SELECT pu_location_id AS a, do_location_id AS b FROM valid_trips WHERE a <> b",
    ):
        if row["a"] in centroids and row["b"] in centroids:
            flows[row["a"], row["b"]] += 1
            pickups[row["a"]] += 1
            dropoffs[row["b"]] += 1
    pairs = [(a, b) for a in pickups for b in dropoffs if a != b]
    miles = {
        (a, b): max(math.dist(centroids[a], centroids[b]) / 5280, 0.5) for a, b in pairs
    }
    features = np.log(
        [(math.e, pickups[a], dropoffs[b], miles[a, b]) for a, b in pairs]
    )
    observed = np.array([flows[pair] for pair in pairs])
    coefficients = np.zeros(4)
    for _ in range(50):
        expected = np.exp(features @ coefficients)
        coefficients += np.linalg.solve(
            features.T @ (features * expected[:, None]),
            features.T @ (observed - expected),
        )
    assert_rows(
        predictions.gravity_demand_model(spark, village_dir),
        [
            (*pair, flows[pair], fitted, flows[pair] / fitted)
            for pair, fitted in zip(pairs, expected)
        ],
    )


@pytest.mark.parametrize(
    "journeys",
    [
        [],
        [(1, 2)],
        [(1, 2), (2, 1)],
        [(1, 2), (2, 1), (2, 1)],
        [(1, 2), (1, 3), (1, 3)],
    ],
)
def test_gravity_fit_handles_rank_deficient_design_matrix(spark, journeys):
    centroids_df = table(
        spark,
        "location_id bigint, x double, y double",
        [(1, 0, 0), (2, 9000, 0), (3, 0, 20000)],
    )
    flows_df = gravity.build_flow_matrix(
        trips(spark, "pu_location_id do_location_id", journeys), centroids_df
    )
    fitted = gravity.predict_flows(flows_df, gravity.fit_gravity(flows_df)).collect()
    assert [row.demand_ratio for row in fitted] == pytest.approx(
        [1] * len(set(journeys)), rel=1e-6
    )
