"""Model training, scoring and evaluation jobs."""

from __future__ import annotations

import datetime
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.jobs.reporting import log, log_metrics, report_aggregates
from ridegap.models import forecast, gravity
from ridegap.models.factors import FactorModel
from ridegap.models.rides import RidePredictionTask
from ridegap.operators.sketches import estimate_medians
from ridegap.study import Study
from ridegap.workspace import materialize


class ModelRun(NamedTuple):
    """A model's predictions and the metrics logged by the job."""

    rows: DataFrame
    report: dict


def train_and_score(
    task: RidePredictionTask, split_date: datetime.date, model_dir: str
) -> ModelRun:
    """Train on rides picked up before ``split_date``, save the model, then reload it to score the later rides.

    Reports the median absolute error of the model and of a baseline that always predicts the training median.
    """
    cutoff = F.lit(split_date).cast("timestamp_ntz")
    required_columns = dict.fromkeys(
        [task.label, *(name for term in task.terms for name in term.columns)]
    )
    train_df = materialize(
        task.rides.filter(F.col("pickup_datetime") < cutoff).select(*required_columns),
        "training",
    )
    median = estimate_medians(train_df, median=task.label).first().median
    if median is None:
        log.warning("there are no rides before %s to learn from", split_date)
    baseline = median if median is not None and math.isfinite(median) else 1.0
    FactorModel.fit(train_df, task.label, task.terms, math.log(baseline)).save(
        model_dir
    )

    model = FactorModel.load(task.rides.sparkSession, model_dir)
    scored_df = model.predict(
        task.rides.filter(F.col("pickup_datetime") >= cutoff), task.prediction
    )
    errors_df = estimate_medians(
        scored_df,
        model=f"abs({task.label} - {task.prediction})",
        baseline=f"abs({task.label} - {baseline}D)",
    )
    metrics = log_metrics(
        f"median absolute error of {task.prediction}", errors_df.first().asDict()
    )
    return ModelRun(scored_df.select(*task.shown, task.prediction), metrics)


def forecast_destinations(
    study: Study, start_date: datetime.date, horizon_days: int = 28
) -> ModelRun:
    """Forecast the origin's daily trips per destination, and report the error against a weekly seasonal naive baseline."""
    daily_demand = materialize(
        forecast.aggregate_daily_demand(study.origin_trips), "daily-demand"
    )
    predictions = materialize(
        forecast.forecast_demand(daily_demand, start_date, horizon_days), "forecast"
    )
    metrics = report_aggregates(
        predictions,
        "squared error of the forecast",
        model="sum(pow(actual_trips - forecast_trips, 2))",
        baseline="sum(pow(actual_trips - baseline_trips, 2))",
    )
    return ModelRun(predictions.drop("baseline_trips"), metrics)


def fit_flow_model(study: Study) -> ModelRun:
    """Fit the gravity model, log its coefficients, and compare actual and predicted trips for each zone pair."""
    flow_matrix = materialize(
        gravity.build_flow_matrix(study.valid_trips, study.centroids), "flow-matrix"
    )
    model = gravity.fit_gravity(flow_matrix)
    return ModelRun(
        gravity.predict_flows(flow_matrix, model),
        log_metrics("gravity coefficients", model._asdict()),
    )
