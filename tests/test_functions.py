"""Tests for casts, date and time functions, dataset names and UDFs."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan
from tripyard.datasets import build_dataset_names, select_datasets
from tripyard.functions import times
from tripyard.functions.names import (
    dataset_name_for_date,
    dataset_month,
    extract_dataset_name,
    extract_dataset_parts,
)
from tripyard.functions.rules import parity, make_scalar_udf
from tripyard.operators.conform import (
    conform,
    parse_trip_times,
    retype,
    union_with_schema_drift,
    widest_schema,
)
from tripyard.services import FHV, FHVHV, GREEN, find_service
from tripyard.session import create_local_df, scoped_settings

# The invalid values are synthetic test data.
CONVERSIONS = [
    (
        "string",
        "int",
        {
            "1": 1,
            " 1.0 ": 1,
            "-2e1": -20,
            "1.5": None,
            "2147483648": None,
            "N/A": None,
            "5d": None,
        },
    ),
    (
        "string",
        "bigint",
        {
            "9007199254740993": 2**53 + 1,
            "7.00": 7,
            "0.5": None,
            str(2**63): None,
            "1e40": None,
        },
    ),
    (
        "string",
        "double",
        {
            ".5": 0.5,
            "+3.": 3.0,
            "NaN": None,
            "inf": None,
            "1,204.50": None,
            "12..5": None,
            "": None,
        },
    ),
    (
        "double",
        "int",
        {1.0: 1, -0.0: 0, 2.5: None, 3e9: None, math.inf: None, math.nan: None},
    ),
    ("double", "bigint", {3e9: 3_000_000_000, 1e19: None}),
    ("bigint", "int", {-(2**31): -(2**31), 2**31: None}),
    (
        "string",
        "timestamp_ntz",
        {
            "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
            "2019-02-30 10:15:00": None,
            "2019-01-01 24:00:00": None,
            "0000-01-01 00:00:00": None,
            "2019-01-01T10:00:00": None,
            "2019": None,
        },
    ),
]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("source, target, cases", CONVERSIONS)
def test_invalid_or_lossy_casts_return_null(spark, ansi, source, target, cases):
    df = create_local_df(spark, enumerate(cases), f"place int, value {source}")
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(retype(df, {"value": target}), enumerate(cases.values()))


def test_conform_matches_case_insensitively_and_adds_missing_columns(spark):
    df = create_local_df(spark, [(7, "x")], "PUlocationID bigint, surplus string")
    conformed_df = conform(df, {"ehail_fee": "double", "pulocationid": "int"})
    assert conformed_df.dtypes == [("ehail_fee", "double"), ("pulocationid", "int")]
    assert_rows(conformed_df, [(None, 7)])


def test_union_widens_types_on_schema_drift(spark):
    monthly_dfs = [
        create_local_df(spark, [(1, "a")], "riders bigint, dataset string"),
        create_local_df(
            spark, [(1.5, "b"), (math.nan, "b")], "Riders double, dataset string"
        ),
        create_local_df(spark, [("c", 2)], "dataset string, fee int"),
    ]
    assert_rows(
        union_with_schema_drift(monthly_dfs),
        [(1.0, None, "a"), (1.5, None, "b"), (None, None, "b"), (None, 2, "c")],
    )


@pytest.mark.parametrize(
    "kinds, widest",
    [
        (("int", "bigint"), "bigint"),
        (("void", "double"), "double"),
        (("date", "timestamp"), "timestamp_ntz"),
    ],
)
def test_widest_type(kinds, widest):
    assert widest_schema({"value": dtype} for dtype in kinds) == {"value": widest}


def test_trip_times_are_parsed_only_for_known_service(spark):
    df = create_local_df(
        spark,
        [("2019-01-01 10:00:00", "soon")],
        "pickup_datetime string, dropOff_datetime string",
    )
    assert_rows(parse_trip_times(df, FHV), [(datetime(2019, 1, 1, 10), None)])
    assert parse_trip_times(df, None).dtypes == df.dtypes


def test_durations_are_whole_wall_clock_seconds(spark):
    cases = [
        (
            datetime(2019, 1, 1, 0, 0, 0, 900_000),
            datetime(2019, 1, 1, 0, 0, 1, 100_000),
            1,
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            datetime(1970, 1, 1, 0, 0, 0, 400_000),
            1,
        ),
        (datetime(2019, 3, 10, 1, 30), datetime(2019, 3, 10, 2, 30), 3600),
        (datetime(2019, 11, 3, 3), datetime(2019, 11, 3, 0), -3 * 3600),
        (None, datetime(2019, 1, 1), None),
    ]
    df = create_local_df(
        spark, [case[:2] for case in cases], "start timestamp_ntz, end timestamp_ntz"
    )
    assert_rows(df.withColumn("seconds", times.duration_seconds("start", "end")), cases)


def test_timestamp_truncation_ignores_daylight_saving(spark):
    df = create_local_df(spark, [(datetime(2019, 3, 10, 2, 30),)], "time timestamp_ntz")
    truncated_df = df.select(
        times.hour_start("time"), times.day_start("time"), times.month_start("time")
    )
    assert_rows(
        truncated_df,
        [(datetime(2019, 3, 10, 2), datetime(2019, 3, 10), datetime(2019, 3, 1))],
    )


def test_date_range_includes_full_end_day_unlike_timestamp_range(spark):
    df = create_local_df(
        spark,
        [(datetime(2019, 3, 31),), (datetime(2019, 3, 31, 0, 0, 1),)],
        "time timestamp_ntz",
    )
    assert (
        df.filter(
            times.between_dates("time", date(2019, 1, 1), date(2019, 3, 31))
        ).count()
        == 2
    )
    assert (
        df.filter(
            times.between_timestamps(
                "time", datetime(2019, 1, 1), datetime(2019, 3, 31)
            )
        ).count()
        == 1
    )


def test_dataset_name_parsing_round_trips(spark):
    files_df = create_local_df(
        spark, [("fhv_tripdata_2019-03_001.csv.gz",)], "file_name string"
    )
    parsed_df = files_df.select(
        extract_dataset_name("file_name").alias("dataset")
    ).withColumns(extract_dataset_parts("dataset"))
    rebuilt_df = parsed_df.withColumn(
        "again", dataset_name_for_date(F.col("service"), dataset_month("dataset"))
    )
    assert_rows(
        rebuilt_df, [("fhv_tripdata_2019-03", "fhv", 2019, 3, "fhv_tripdata_2019-03")]
    )


def test_dataset_selection_and_service_lookup():
    file_names = [
        "fhv_tripdata_2019-01_0.csv",
        "fhv_tripdata_2019-01_1.csv",
        "fhvhv_tripdata_2019-01.csv",
        "notes.txt",
    ]
    assert select_datasets(file_names, "fhv") == ["fhv_tripdata_2019-01"]
    assert select_datasets(file_names, "fhv", [2019], [2]) == []
    assert build_dataset_names(["green"], [2020], [12, 3, 3]) == [
        "green_tripdata_2020-03",
        "green_tripdata_2020-12",
    ]
    assert [
        find_service(name) for name in ("fhvhv_2021", "fhv_2019", "greenery", "zones")
    ] == [FHVHV, FHV, GREEN, None]


def test_scalar_udf_preserves_precision_and_skips_nulls(spark):
    df = create_local_df(
        spark, [(2,), (-3,), (2,), (2**53 + 1,), (None,)], "number bigint"
    ).coalesce(1)
    parity_udf = make_scalar_udf(
        lambda number: "odd" if number % 2 else "even", "string"
    )
    labelled_df = df.select(parity_udf("number"), parity("number"))
    assert_rows(
        labelled_df, [(label, label) for label in ("even", "odd", "even", "odd", None)]
    )
    assert "ArrowEvalPython" in get_physical_plan(labelled_df)


def test_scalar_udf_supports_date_and_array_types(spark):
    df = create_local_df(
        spark, [(date(2021, 6, 15), [1, 2]), (None, None)], "day date, parts array<int>"
    )
    year_month_udf = make_scalar_udf(
        lambda day: [day.strftime("%Y"), day.strftime("%m")], "array<string>"
    )
    assert_rows(
        df.select(year_month_udf("day"), make_scalar_udf(sum, "bigint")("parts")),
        [(["2021", "06"], 3), (None, None)],
    )
