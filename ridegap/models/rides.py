"""Taxi fare and ride duration prediction tasks for the factor model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegap.functions.clock import day_of_week
from ridegap.functions.geometry import distance
from ridegap.models.factors import Term
from ridegap.operators.trips import TRIP_COLUMNS, filter_plausible_durations
from ridegap.workspace import materialize


@dataclass(frozen=True)
class RidePredictionTask:
    """Ride features, label and prediction column names, model terms, and the columns to output with predictions."""

    rides: DataFrame
    label: str
    prediction: str
    terms: tuple[Term, ...]
    shown: tuple[str, ...]


def _time_features() -> dict[str, Column]:
    return {
        "pickup_hour": F.hour("pickup_datetime"),
        "is_weekend": day_of_week("pickup_datetime") > 5,
    }


def build_fare_task(trips: DataFrame) -> RidePredictionTask:
    """Build the task that predicts a valid trip's fare from its distance, operator, time of day and zones."""
    # Bucket distances on a log scale: each band is about 9% wide, and each range spans four bands.
    distance_band = F.floor(F.ln("trip_distance") * 12)
    features = _time_features() | {
        "distance_band": distance_band,
        "distance_range": F.shiftright(distance_band, 2),
    }
    rides = trips.select(*TRIP_COLUMNS).withColumns(features)
    terms = (
        Term(("distance_band",), prior=0.1, clip=3.0),
        Term(("service_type", "operator", "distance_range"), prior=3, clip=0.5),
        Term(("service_type", "is_weekend", "pickup_hour"), prior=10, clip=0.25),
        Term(("service_type", "pu_location_id", "do_location_id"), prior=8, clip=0.2),
    )
    return RidePredictionTask(
        rides, "fare_amount", "predicted_fare", terms, TRIP_COLUMNS
    )


def build_duration_task(trips: DataFrame, centroids: DataFrame) -> RidePredictionTask:
    """Build the task that predicts a valid trip's duration in minutes.

    The features use only zones and time of day, which are also known for a planned route.
    """
    output_cols = (
        "service_type",
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "duration_min",
    )
    zone_centroids = materialize(centroids, "centroids")
    rides = filter_plausible_durations(trips).select(*output_cols)
    for prefix in ("pu", "do"):
        zone_coords = zone_centroids.selectExpr(
            f"location_id AS {prefix}_location_id",
            f"x AS {prefix}_x",
            f"y AS {prefix}_y",
        )
        rides = rides.join(zone_coords, f"{prefix}_location_id", "left")
    # Bands widen from a sixth of a mile at one mile to half a mile at ten. Zones without a centroid get a null band.
    distance_band = F.floor(F.sqrt(distance("pu_x", "pu_y", "do_x", "do_y")) / 6)
    rides = rides.select(
        *output_cols, distance_band.alias("distance_band")
    ).withColumns(_time_features())
    terms = (
        Term(("distance_band",), prior=0.1, clip=3.0),
        Term(("is_weekend", "pickup_hour"), prior=5, clip=0.7),
        Term(("pu_location_id", "do_location_id"), prior=10, clip=0.5),
    )
    return RidePredictionTask(
        rides, "duration_min", "predicted_min", terms, output_cols
    )
