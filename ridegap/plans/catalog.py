"""Registry of predefined analyses, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridegap.plans import (
    coverage,
    demand,
    gaps,
    geography,
    predictions,
    proposals,
    timetables,
)
from ridegap.plans.steps import gap_steps, spatial_steps, timetable_steps, trip_steps

_MODULES = (
    *(gaps, demand, coverage, timetables, geography, proposals, predictions),
    *(trip_steps, timetable_steps, spatial_steps, gap_steps),
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in _MODULES
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
