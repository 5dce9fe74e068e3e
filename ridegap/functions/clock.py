"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
around daylight saving transitions. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts_col: str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.expr(f"trunc(CAST({ts_col} AS DATE), 'month')")


def hour_start(ts_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"CAST(CAST({ts_col} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts_col}))"
    )


def epoch_day(ts_col: str) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return F.expr(f"unix_date(CAST({ts_col} AS DATE))")


def epoch_hour(ts_col: str) -> Column:
    """Return the number of whole hours since 1970-01-01."""
    return epoch_day(ts_col).cast("bigint") * 24 + F.hour(ts_col)


def epoch_micros(ts_col: str) -> Column:
    """Return the number of microseconds since 1970-01-01."""
    return F.expr(
        f"({ts_col} - TIMESTAMP_NTZ'1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def day_of_week(ts_col: str) -> Column:
    """Return the ISO day of week, from 1 (Monday) to 7 (Sunday)."""
    return F.expr(f"weekday(CAST({ts_col} AS DATE)) + 1")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the fractional minutes from ``start_col`` to ``end_col``."""
    return F.expr(f"(({end_col} - {start_col}) DIV INTERVAL '0.000001' SECOND) / 6e7")
