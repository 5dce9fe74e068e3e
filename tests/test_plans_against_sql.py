"""Tests that each plan with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from ridegap.plans import sql
from ridegap.plans.catalog import PLANS
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in PLANS if name in sql.names()])
def test_plan_matches_sql_definition(spark, city_dir, name):
    assert_matches_sql(
        PLANS[name](spark, city_dir), city_dir, sql.build_definition_query(name)
    )
