"""Helpers for reporting rejected rows and job metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegap.errors import MalformedInputError
from ridegap.functions.parsing import cast_strict
from ridegap.sources.parquet import write_table

log = logging.getLogger("ridegap")


def report_rejects(
    rejects_df: DataFrame,
    description: str,
    path: str | None = None,
    strict: bool = False,
) -> int:
    """Count and log rejected rows, writing them to ``path`` if given. With ``strict``, raise if there are any."""
    if path is not None:
        rejects_df = write_table(rejects_df, path)
    count = rejects_df.count()
    if count and strict:
        raise MalformedInputError(
            f"{count:,} {description}, such as {rejects_df.first().asDict()}"
        )
    if count:
        log.warning(
            "left out %s %s%s",
            f"{count:,}",
            description,
            f"; see {path}" if path else "",
        )
    return count


def validate_numeric_columns(
    df: DataFrame, columns: Sequence[str], description: str
) -> None:
    """Fail fast on the first non-numeric value in ``columns``, avoiding a full scan to count them all."""
    try:
        df.agg(*(F.max(cast_strict(F.col(name))) for name in columns)).collect()
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise MalformedInputError(
            f"at least 1 {description}; {error.getMessageParameters()['errorMessage']}"
        ) from None


def log_metrics(description: str, metrics: dict) -> dict:
    """Log metrics on one line and return them."""
    log.info(
        "%s: %s",
        description,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return metrics


def report_aggregates(df: DataFrame, description: str, **agg_exprs: str) -> dict:
    """Compute, log and return SQL aggregates over a materialized result."""
    metrics_df = df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    )
    return log_metrics(description, metrics_df.first().asDict())
