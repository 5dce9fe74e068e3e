"""Literal columns built from nested Python values."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(value: list, data_type: str) -> Column:
    """Build a typed array literal from a list, which may be nested or empty.

    ``lit`` would make one JVM call per element, which dominates iteration time in small iterative jobs.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
