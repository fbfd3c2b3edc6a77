"""Tests for JDBC loads and reads, using a Derby database embedded in the test's Spark process."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_rows
from tripyard.session import create_local_df, scoped_settings
from tripyard.sources.database import compute_partition_bounds, workspace_database
from tripyard.workspace import Workspace


@pytest.fixture
def database(spark, workspace):
    with scoped_settings(
        spark, {"spark.tripyard.jdbc.url": "jdbc:derby:memory:tests;create=true"}
    ):
        return workspace_database(spark, workspace)


def list_tables(database):
    query_prefix = "SELECT tablename FROM sys.systables NATURAL JOIN sys.sysschemas WHERE schemaname"
    return [
        row[0]
        for row in database.query(f"{query_prefix} = '{database.schema}'").collect()
    ]


def test_load_replaces_rows_and_schema(spark, database):
    database.replace_table(spark.range(5), "trips-2019")
    rows = [
        ("é ", datetime(2019, 3, 10, 2, 30, 0, 1)),
        ("", None),
        (None, datetime(2019, 11, 3, 1, 30)),
    ]
    assert (
        database.replace_table(
            create_local_df(spark, rows, "text string, time timestamp_ntz"),
            "trips-2019",
        )
        == 3
    )

    assert_rows(database.read_table("trips-2019"), rows)
    assert_rows(database.read_table("trips-2019").filter("text = ''"), rows[1:2])
    assert list_tables(database) == ["trips-2019"]


def test_empty_input_creates_empty_table(spark, database):
    assert (
        database.replace_table(
            create_local_df(spark, [], "time timestamp_ntz"), "trips"
        )
        == 0
    )
    assert database.read_table("trips", split_on="time").isEmpty()


def test_failed_load_preserves_existing_table(spark, database):
    database.replace_table(spark.range(2), "trips")
    # Derby cannot store infinity, so one task fails while the others commit.
    invalid_df = spark.range(100).selectExpr("IF(id = 50, double('inf'), id) AS id")
    with pytest.raises(Exception, match="outside the range"):
        database.replace_table(invalid_df, "trips")

    assert_rows(database.read_table("trips"), [(0,), (1,)])
    assert list_tables(database) == ["trips"]


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def write_with_duplicate_on_first_call(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if not calls:
            original_jdbc(spark.range(1).write, url, table, "append", properties)
        calls.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicate_on_first_call)
    assert database.replace_table(spark.range(3), "trips") == 3
    assert_rows(database.read_table("trips"), [(0,), (1,), (2,)])
    assert len(calls) == 2


def test_time_partitioned_read_is_complete_balanced_and_within_connection_limit(
    spark, database
):
    timestamps = [datetime(2019, 1, 1) + timedelta(hours=3 * n) for n in range(600)]
    timestamps += [datetime(2019, 6, 1) + timedelta(minutes=4 * n) for n in range(360)]
    timestamps += [None, None, datetime(2001, 1, 1), datetime(2036, 2, 7)]
    database.replace_table(spark.range(0), "other")
    create_local_df(spark, zip(timestamps), "time timestamp_ntz").write.jdbc(
        database.url, f'"{database.schema}"."trips"'
    )

    df = replace(database, max_connections=5).read_table("trips", split_on="time")
    assert_rows(df, [(timestamp,) for timestamp in timestamps])
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    assert (
        len(partition_sizes) == 5
        and max(partition_sizes.values()) < 1.1 * len(timestamps) / 5
    )


def test_loaded_table_reads_into_balanced_partitions_despite_timestamp_skew(
    spark, database
):
    timestamps = (
        [None] * 300
        + [datetime(2019, 1, 1)] * 300
        + [datetime(2019, 1, 2) + timedelta(n) for n in range(300)]
    )
    database.replace_table(
        create_local_df(spark, zip(timestamps), "time timestamp_ntz").coalesce(1),
        "trips",
    )

    df = replace(database, max_connections=5).read_table("trips")
    assert_rows(df, zip(timestamps))
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    assert (
        len(partition_sizes) == 5
        and max(partition_sizes.values()) < 1.1 * len(timestamps) / 5
    )


def test_filtered_load_scans_source_once(spark, database):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    source_df = spark.range(0, 10, 1, 1).mapInArrow(count_scan, "id long")
    assert database.replace_filtered(source_df, "trips", F.col("id") < 4) == (10, 4)
    assert scan_count.value == 1


def test_workspace_drops_its_schema_on_exit(spark, database):
    database.replace_table(spark.range(1), "trips")
    with scoped_settings(spark, {"spark.tripyard.jdbc.url": database.url}), Workspace(
        spark
    ) as other_workspace:
        workspace_database(spark, other_workspace).replace_table(
            spark.range(1), "trips"
        )
    schemas = {
        row[0]
        for row in database.query("SELECT schemaname FROM sys.sysschemas").collect()
    }
    assert database.schema in schemas and other_workspace.name not in schemas


def test_rejects_timestamps_in_timezone_where_derby_would_shift_them(spark, database):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    try:
        with pytest.raises(RuntimeError, match="TZ=UTC"):
            database.replace_table(
                create_local_df(spark, [], "time timestamp_ntz"), "trips"
            )
    finally:
        timezone_cls.setDefault(original_timezone)


def test_compute_partition_bounds():
    assert (
        compute_partition_bounds({}, 4) == compute_partition_bounds({None: 9}, 4) == []
    )
    assert compute_partition_bounds({date(2019, 1, 1): 10}, 2) == [
        datetime(2019, 1, 1, 12)
    ]
    assert compute_partition_bounds({None: 30, date(2019, 1, 1): 10}, 4) == [
        datetime(2019, 1, 1)
    ]


def test_repr_omits_credentials(database):
    # This is a dummy password for the test.
    assert "hunter2" not in repr(replace(database, properties={"password": "hunter2"}))
