"""Test reports and audits on small synthetic inputs against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_rows
from tripyard.operators import audits
from tripyard.operators.counts import base_activity
from tripyard.operators.csv_checks import infer_column_types
from tripyard.plans.reports import daily_trip_counts
from tripyard.plans.zones import zone_trip_counts
from tripyard.session import create_local_df

ZONE_ROWS = [("1", "Bay"), ("2", "Arch"), ("3", "Bay"), ("4", "Cove"), ("4", "Dock")]
ZONE_SCHEMA = "locationid string, zone_name string"
JANUARY = "green_tripdata_2019-01"
FEBRUARY = "green_tripdata_2019-02"


def test_daily_counts_are_sorted_by_date_nulls_first(spark, tmp_path):
    days = [datetime(2019, 1, day) for day in range(1, 21)]
    trips = create_local_df(
        spark,
        zip([*days[::-1], None, datetime(2019, 1, 1, 23)]),
        "lpep_pickup_datetime timestamp_ntz",
    )
    trips.write.parquet(f"{tmp_path}/green_trips.parquet")
    expected = [(None, 1), (days[0], 2), *((day, 1) for day in days[1:])]
    assert (
        list(map(tuple, daily_trip_counts(spark, str(tmp_path)).collect())) == expected
    )


def test_zones_are_sorted_by_count_desc_then_name_nulls_last(spark, tmp_path):
    trips = create_local_df(spark, zip([4, 99, None, 1, 3, 2]), "pulocationid long")
    trips.write.parquet(f"{tmp_path}/fhvhv_trips.parquet")
    create_local_df(spark, ZONE_ROWS, ZONE_SCHEMA).write.parquet(
        f"{tmp_path}/zone_lookup.parquet"
    )
    expected = [("Bay", 2), ("Arch", 1), ("Cove", 1), ("Dock", 1), (None, 1)]
    assert (
        list(map(tuple, zone_trip_counts(spark, str(tmp_path)).collect())) == expected
    )


def test_base_activity(spark):
    rows = [
        ("B1", datetime(2018, 12, 31, 23), datetime(2019, 1, 1, 0, 30), None, None),
        ("B1", datetime(2019, 1, 1, 8), datetime(2019, 1, 1, 9), 1, None),
        ("B1", None, datetime(2019, 1, 31), 1, 2),
        (None, datetime(2019, 1, 5), None, None, None),
    ]
    time_fields = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    trips = create_local_df(
        spark,
        rows,
        f"dispatching_base_num string, {time_fields}, pulocationid int, dolocationid int",
    )
    assert_rows(
        base_activity(trips),
        [("B1", date(2019, 1, 1), 3, 2, 1, 1.5), (None, None, 1, 0, 1, None)],
    )


def test_reissue_differences_count_duplicates_individually(spark):
    original_rows = [
        (1.0, JANUARY),
        (1.0, JANUARY),
        (math.nan, JANUARY),
        (5.0, JANUARY),
        (9.0, "green_tripdata_2018-12"),
    ]
    reissued_rows = [
        (1, 0.5, JANUARY),
        (None, None, JANUARY),
        (6, None, JANUARY),
        (1, None, FEBRUARY),
    ]
    actual = audits.reissue_differences(
        create_local_df(spark, original_rows, "riders double, dataset string"),
        create_local_df(spark, reissued_rows, "riders int, fee double, dataset string"),
    )
    assert_rows(actual, [(JANUARY, 2, 2, 1), (FEBRUARY, 0, 0, 1)])


def test_types_are_inferred_from_all_files_of_a_month(spark):
    files = {
        f"{JANUARY}_0.csv": [
            "N,X,Note,When,Empty",
            '1,2,"3,4",2019-01-01 10:00:00,',
            '"-7",,5,,""',
        ],
        f"{JANUARY}_1.csv": ["n,x", ",2.5"],
    }
    rows = [(name, *line) for name, lines in files.items() for line in enumerate(lines)]
    actual = infer_column_types(
        create_local_df(
            spark, rows, "file_name string, line_no bigint, line_text string"
        )
    )
    expected_types = [
        ("n", "bigint", 2),
        ("x", "double", 2),
        ("note", "string", 2),
        ("when", "timestamp", 1),
    ]
    assert_rows(actual.drop("dataset"), [*expected_types, ("empty", "string", 0)])


def test_missing_value_cleaning_and_column_total_audits(spark):
    rows = [(0.0, 5.0), (None, 5.0), (math.nan, 0.0), (2.0, None), (1.0, -3.0)]
    trips = create_local_df(
        spark, rows, "passenger_count double, fare_amount double"
    ).selectExpr("*", "'a' AS dataset")
    assert_rows(
        audits.missing_values(trips),
        [("a", "passenger_count", 5, 2, 0), ("a", "fare_amount", 5, 1, 1)],
    )
    assert_rows(audits.cleaning_pass_counts(trips), [("a", 5, 4, 3, 2)])
    expected_totals = [
        ("a", "passenger_count", "double", 5, 3, 3.0),
        ("a", "fare_amount", "double", 5, 4, 7.0),
    ]
    assert_rows(audits.column_totals(trips), expected_totals)
