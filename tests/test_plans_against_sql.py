"""Check that every plan with a reference SQL query matches DuckDB on the shared and edge-case tables."""

import sys

import pytest

from tests.support import assert_matches_sql, data_dir, get_physical_plan
from tripyard.plans.listing import all_plans

PLANS = all_plans()
SQL = {
    name: text
    for name, plan in PLANS.items()
    if (text := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    original_conf = spark.conf.getAll
    result = PLANS[name](spark, odd_dir)

    assert_matches_sql(result, SQL[name], odd_dir)
    assert "CartesianProduct" not in get_physical_plan(
        result
    ) and "NestedLoopJoin" not in get_physical_plan(result)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_shared_tables(spark, name):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(PLANS[name](spark, input_dir), SQL[name], input_dir)
