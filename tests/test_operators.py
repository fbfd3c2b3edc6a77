"""Tests for lookup, repartitioning, median, cleaning and approximate aggregation operators."""

import math
import random
import statistics
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    data_dir,
    connect_duckdb,
    count_spark_jobs,
    get_physical_plan,
    collect_sorted,
)
from tripyard.datasets import build_dataset_names
from tripyard.operators.audits import duplicate_trip_counts
from tripyard.operators.cleaning import (
    fill_passenger_count,
    passes_fare_rule,
    passes_passenger_rule,
)
from tripyard.operators.estimates import distinct_bases
from tripyard.operators.medians import exact_medians
from tripyard.operators.spread import (
    repartition_round_robin,
    rebalance_by_key,
    repeat_rows,
    repartition_to_cores,
)
from tripyard.operators.sql import run_sql
from tripyard.operators.trips import top_rows
from tripyard.plans import estimates, sql_parts
from tripyard.session import (
    core_count,
    create_local_df,
    many_folders_settings,
    scoped_settings,
)

ZONE_ROWS = [
    ("001", "One"),
    ("2", "Two"),
    ("2", "Deux"),
    ("n/a", "Nowhere"),
    (None, "Null"),
]
TRIPS = [(1, 2), (99, 1), (None, None)]
ENRICHED_TRIPS = [
    (1, 2, "One", "Two"),
    (1, 2, "One", "Deux"),
    (99, 1, None, "One"),
    (None, None, None, None),
]


def partition_sizes(df):
    return Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())


@pytest.mark.parametrize("crowded", [None, date.min])
def test_rebalance_splits_only_skewed_key_even_with_duplicate_rows(spark, crowded):
    other_keys = F.date_from_unix_date((F.col("id") % 100).cast("int"))
    key = F.when(F.col("id") % 3 != 0, other_keys).otherwise(
        F.lit(str(crowded)).try_cast("date")
    )
    with many_folders_settings(spark):
        rebalanced = rebalance_by_key(
            spark.range(0, 30_000, 1, 1).select(key.alias("key")), "key", lot=100
        )
        tasks_per_key = Counter(
            key
            for key, _ in set(
                collect_sorted(rebalanced.select("key", F.spark_partition_id()))
            )
        )
    assert tasks_per_key.pop(crowded) > 1
    assert set(tasks_per_key.values()) == {1}


@pytest.mark.parametrize("crowded", [None, "0001-01-01"])
def test_rebalance_with_known_sizes_salts_distinct_rows_without_count_or_sort(
    spark, crowded
):
    key = (
        F.when(F.col("id") < 10_000, F.lit(crowded))
        .otherwise("2019-01-01")
        .cast("date")
    )
    df = spark.range(0, 10_050, 1, 1).withColumn("key", key)
    key_counts = {crowded: 12_000, "2019-01-01": 50}
    assert (
        count_spark_jobs(spark, lambda: rebalance_by_key(df, "key", 100, key_counts))
        == 0
    )

    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        rebalanced = rebalance_by_key(df, "key", 100, key_counts)
        rows_per_task = [
            n_rows
            for _, n_rows in rebalanced.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(rows_per_task) == 10_050 and max(rows_per_task) < 10_050 / 3
    assert "Sort" not in get_physical_plan(rebalanced)


@pytest.mark.parametrize(
    "spread",
    [
        lambda df: repartition_round_robin(df, 4),
        lambda df: rebalance_by_key(df, "dataset", 10),
    ],
)
def test_partition_assignment_is_independent_of_row_order(spark, spread):
    df = spark.range(0, 900, 1, 3).selectExpr(
        "id % 500 AS trip", "string(id % 2) AS dataset"
    )
    # Cache both DataFrames so that the sorts are not optimised away.
    asc_df, desc_df = (
        df.sortWithinPartitions(order).cache()
        for order in (F.asc("trip"), F.desc("trip"))
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assignments = [
            collect_sorted(spread(sorted_df).select("*", F.spark_partition_id()))
            for sorted_df in (asc_df, desc_df)
        ]
    spark.catalog.clearCache()
    assert assignments[0] == assignments[1]


def test_repartition_to_cores_shuffles_only_underpartitioned_input(spark):
    single_partition_df = spark.range(0, 8_000, 1, 1).withColumn(
        "dataset", F.lit("same")
    )
    assert len(
        partition_sizes(repartition_to_cores(single_partition_df, lot=10))
    ) == core_count(spark)
    partitioned_df = spark.range(0, 8_000, 1, core_count(spark)).withColumn(
        "dataset", F.lit("same")
    )
    assert "Exchange" not in get_physical_plan(repartition_to_cores(partitioned_df))


def test_repeat_rows_splits_large_counts_into_chunks(spark):
    repeated = repeat_rows(
        create_local_df(
            spark, [("few", 3), ("lot", 10), ("many", 95)], "name string, n bigint"
        ),
        "n",
        10,
    )
    assert Counter(collect_sorted(repeated)) == {
        ("few",): 3,
        ("lot",): 10,
        ("many",): 95,
    }
    assert max(partition_sizes(repeated).values()) <= 10 * math.ceil(
        10 / core_count(spark)
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.floats(-1e300, 1e300),
            st.sampled_from([0.0, -0.0, 1.0, 5e-324]),
        ),
        max_size=40,
    )
)
def test_exact_medians_match_statistics_median(spark, values):
    non_null = [value for value in values if value is not None]
    actual = exact_medians(
        create_local_df(spark, [(value,) for value in values], "x double"), ["x"]
    )["x"]
    assert actual == (
        pytest.approx(statistics.median(non_null), rel=1e-15, abs=1e-300)
        if non_null
        else None
    )


def test_exact_medians_handle_close_tied_and_non_finite_values(spark):
    rng = random.Random(1)
    rows = [
        (1 + rng.random() * 1e-9, rng.choice([1, 1, 2, 3]), math.nan)
        for _ in range(3_000)
    ]
    rows += [(math.inf, None, math.nan), (-math.inf, None, None)]
    df = create_local_df(spark, rows, "close double, tied int, unknown double")
    actual = exact_medians(df, df.columns)
    assert actual == {
        "close": statistics.median(row[0] for row in rows),
        "tied": statistics.median(row[1] for row in rows[:-2]),
        "unknown": None,
    }


def test_cleaning_rules_differ_on_missing_values(spark):
    values = {
        "zero": 0.0,
        "minus zero": -0.0,
        "one": 1.0,
        "negative": -1.0,
        "null": None,
        "nan": math.nan,
    }
    rows = [(name, value, value) for name, value in values.items()]
    trips = create_local_df(
        spark, rows, "name string, passenger_count double, fare_amount double"
    )
    assert_rows(
        trips.filter(passes_fare_rule()).select("name"), [("one",), ("negative",)]
    )
    filled = fill_passenger_count(trips.filter(passes_passenger_rule())).drop(
        "fare_amount"
    )
    assert_rows(filled, [("one", 1.0), ("negative", -1.0), ("null", 0.0), ("nan", 0.0)])


def test_top_rows_skip_missing_values_and_break_ties(spark):
    df = create_local_df(
        spark,
        [(5.0, None), (5.0, 2), (math.nan, 1), (None, 0), (4.0, 0)],
        "tip double, id int",
    )
    assert_rows(top_rows(df, "tip", ["id"]), [(5.0, 2)])


def test_duplicates_are_counted_across_more_than_64_datasets(spark):
    names = build_dataset_names(["green"], range(2010, 2021), range(1, 13))
    rows = [
        (trip, name)
        for index, name in enumerate(names)
        for trip in (-1, index, index, index + 1)
    ]
    expected = [(names[0], 4, 3, 0, 1), *((name, 4, 1, 2, 1) for name in names[1:])]
    assert_rows(
        duplicate_trip_counts(create_local_df(spark, rows, "trip int, dataset string")),
        expected,
    )


def test_run_sql_uses_latest_views_and_binds_parameters(spark):
    query = "SELECT count(*) FROM trips WHERE to_date(time) = :day"
    for n_rows in (1, 2):
        trips = create_local_df(
            spark, [(datetime(2020, 1, 1, 5),)] * n_rows, "time timestamp_ntz"
        )
        assert_rows(
            run_sql(spark, query, {"trips": trips}, {"day": date(2020, 1, 1)}),
            [(n_rows,)],
        )


def test_distinct_bases_are_exact_at_low_cardinality(spark, odd_dir):
    exact_sql = "SELECT coalesce(dataset, 'all'), count(*), count(DISTINCT dispatching_base_num) FROM fhv_trips GROUP BY"
    for input_dir in (odd_dir, data_dir("sf0.01")):
        expected = (
            connect_duckdb(input_dir).sql(f"{exact_sql} ROLLUP (dataset)").fetchall()
        )
        assert_rows(estimates.approx_distinct_bases(spark, input_dir), expected)


def test_distinct_bases_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    trips = spark.range(150_000).selectExpr(
        "string(id % 2) AS dataset", "string(id DIV 2) AS dispatching_base_num"
    )
    baseline = collect_sorted(distinct_bases(trips).drop("n_trips"))
    assert [estimate for _, estimate in baseline] == pytest.approx(
        [75_000] * 3, rel=0.03
    )
    assert (
        collect_sorted(
            distinct_bases(trips.union(trips).repartition(5)).drop("n_trips")
        )
        == baseline
    )


def test_duration_percentile_rank_error_is_within_half_a_percent(spark, odd_dir):
    seconds_expr = sql_parts.seconds_between(
        "tpep_pickup_datetime", "tpep_dropoff_datetime"
    )
    for input_dir in (odd_dir, data_dir("sf0.1")):
        durations_sql = f"SELECT pulocationid, {seconds_expr} AS seconds FROM yellow_trips WHERE seconds IS NOT NULL"
        per_location_sql = (
            f"SELECT pulocationid, list(seconds) FROM ({durations_sql}) GROUP BY 1"
        )
        durations_by_location = dict(
            connect_duckdb(input_dir).sql(per_location_sql).fetchall()
        )
        actual = estimates.approx_duration_percentiles(spark, input_dir).collect()
        assert len(actual) == len(durations_by_location)
        for location, n_trips, *percentiles in actual:
            durations = sorted(durations_by_location[location])
            assert n_trips == len(durations) and percentiles == sorted(percentiles)
            for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
                min_rank = math.floor((quantile - 0.005) * n_trips)
                max_rank = math.ceil((quantile + 0.005) * n_trips)
                assert estimate in durations[max(min_rank - 1, 0) : max_rank]
