"""Physical plan tests for column pruning, predicate pushdown, pre-aggregation and shuffle counts."""

import re

import pytest

from tests.support import get_physical_plan
from tripyard.plans.listing import all_plans
from tripyard.session import scoped_settings

PLANS = all_plans()


def columns_read(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("trip_durations", 0),
        ("trips_of_one_day", 0),
        ("longest_distance_trip", 0),
        ("largest_tip_dropoff_zone", 0),
        ("zone_names_by_sql", 0),
        ("union_drifting_schemas", 0),
        ("monthly_zone_revenue", 1),
        ("base_monthly_activity", 1),
        ("calendar_coverage", 1),
        ("missing_value_audit", 1),
        ("out_of_month_audit", 1),
        ("unmatched_location_audit", 2),
    ],
)
def test_number_of_shuffles(spark, odd_dir, name, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(PLANS[name](spark, odd_dir))))
        == shuffles
    )


@pytest.mark.parametrize("name", ["repeated_trip_audit", "reissue_changes"])
def test_full_trip_rows_are_shuffled_only_once(spark, odd_dir, name):
    assert (
        len(
            re.findall(
                r"\bExchange .*pickup_datetime",
                get_physical_plan(PLANS[name](spark, odd_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["approx_distinct_bases", "approx_frequent_routes", "tip_data_split"]
)
def test_shared_subplan_reuses_exchange(spark, odd_dir, name):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert "ReusedExchange" in get_physical_plan(PLANS[name](spark, odd_dir))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("daily_trip_counts", {"lpep_pickup_datetime"}),
        ("longest_distance_trip", {"lpep_pickup_datetime", "trip_distance"}),
        ("approx_frequent_routes", {"pulocationid", "dolocationid"}),
        ("zone_trip_counts", {"pulocationid", "locationid", "zone_name"}),
        ("cleaning_row_audit", {"dataset", "passenger_count", "fare_amount"}),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, name, columns):
    assert columns_read(get_physical_plan(PLANS[name](spark, odd_dir))) == columns


@pytest.mark.parametrize(
    "name",
    ["trips_of_one_day", "trips_on_day", "passenger_count_split", "calendar_coverage"],
)
def test_date_filters_are_pushed_down(spark, odd_dir, name):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", get_physical_plan(PLANS[name](spark, odd_dir))
    )
    assert pushed_filters and all(
        re.search(r"GreaterThanOrEqual\(\w*pickup_datetime", filters)
        for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["zone_trip_counts", "route_summary", "top_zones_per_month"]
)
def test_trips_are_aggregated_before_zone_join(spark, odd_dir, name):
    plan = get_physical_plan(PLANS[name](spark, odd_dir))
    assert plan.rindex("BroadcastHashJoin") < plan.index("partial_count")
