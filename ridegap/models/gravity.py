"""Gravity model that estimates trips between two zones from their trip volumes and the distance between them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegap import defaults
from ridegap.functions.geometry import distance
from ridegap.operators.keys import ZONE_PAIR_KEY
from ridegap.workspace import materialize

# Lower bound on the distance between zones, since the log of a tiny distance would dominate the fit.
MIN_MILES = 0.5

_FEATURES = ("log_pickups", "log_dropoffs", "log_miles")


class GravityModel(NamedTuple):
    """Intercept and feature coefficients of the linear predictor for ``ln(expected trips)``."""

    intercept: float
    log_pickups: float
    log_dropoffs: float
    log_miles: float


def build_flow_matrix(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return ``trip_count`` and the model features for every origin with pickups and destination with drop-offs.

    Pairs without trips also inform the fit, so they are included with a zero count. Trips are aggregated
    first, so the size of the matrix depends only on the number of zones.
    """
    flows = (
        trips.filter("pu_location_id != do_location_id")
        .groupBy(*ZONE_PAIR_KEY)
        .agg(F.count("*").alias("trip_count"))
    )
    for prefix in ("pu", "do"):
        zone_coords = centroids.selectExpr(
            f"location_id AS {prefix}_location_id",
            f"x AS {prefix}_x",
            f"y AS {prefix}_y",
        )
        flows = flows.join(zone_coords, f"{prefix}_location_id")
    flows = materialize(flows, "flows")

    origins = flows.groupBy("pu_location_id", "pu_x", "pu_y").agg(
        F.ln(F.sum("trip_count")).alias("log_pickups")
    )
    destinations = flows.groupBy("do_location_id", "do_x", "do_y").agg(
        F.ln(F.sum("trip_count")).alias("log_dropoffs")
    )
    indexed_destinations = destinations.withColumn(
        "column_no", F.row_number().over(Window.orderBy("do_location_id"))
    )
    miles = distance("pu_x", "pu_y", "do_x", "do_y") / defaults.FEET_PER_MILE
    return (
        origins.withColumn(
            "column_no", F.explode(F.sequence(F.lit(1), F.lit(destinations.count())))
        )
        .join(indexed_destinations, "column_no")
        .filter("pu_location_id != do_location_id")
        .join(flows.select(*ZONE_PAIR_KEY, "trip_count"), ZONE_PAIR_KEY, "left")
        .withColumn("log_miles", F.ln(F.greatest(miles, F.lit(MIN_MILES))))
        .selectExpr(*ZONE_PAIR_KEY, "coalesce(trip_count, 0) AS trip_count", *_FEATURES)
    )


def fit_gravity(flow_matrix: DataFrame) -> GravityModel:
    """Fit an unregularized Poisson regression by maximum likelihood. All coefficients are 0 for an empty matrix."""
    if flow_matrix.isEmpty():
        return GravityModel(0.0, 0.0, 0.0, 0.0)
    regression = GeneralizedLinearRegression(
        family="poisson", labelCol="trip_count", maxIter=100, tol=1e-9
    )
    model = regression.fit(
        flow_matrix.select(
            "trip_count", array_to_vector(F.array(*_FEATURES)).alias("features")
        )
    )
    return GravityModel(model.intercept, *map(float, model.coefficients))


def predict_flows(flow_matrix: DataFrame, model: GravityModel) -> DataFrame:
    """Return ``expected_trips`` and ``demand_ratio`` (actual / expected) for each zone pair."""
    expected = F.exp(
        sum(
            (getattr(model, name) * F.col(name) for name in _FEATURES),
            F.lit(model.intercept),
        )
    )
    ratio = F.try_divide("trip_count", expected)
    return flow_matrix.select(
        *ZONE_PAIR_KEY,
        "trip_count",
        expected.alias("expected_trips"),
        ratio.alias("demand_ratio"),
    )
