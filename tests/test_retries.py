"""Test that jobs produce exact rows and counts when tasks fail partway and are retried, as after executor loss."""

from datetime import datetime

import pytest
from pyspark import TaskContext

from tests.support import assert_rows
from tripyard.jobs.staging import stage
from tripyard.jobs.warehouse_loads import AppendReport, fill_nulls_and_append
from tripyard.session import create_local_df
from tripyard.sources.database import workspace_database
from tripyard.sources.warehouse import Layout

DATASET = "green_tripdata_2019-01"
ROWS = [(datetime(2019, 1, 1 + n % 3), n % 4 or None, DATASET) for n in range(400)]


@pytest.fixture
def flaky(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    trips = create_local_df(
        spark, ROWS, "time timestamp_ntz, passenger_count int, dataset string"
    ).coalesce(2)
    return trips.mapInArrow(fail_first_attempt, trips.schema)


def test_lake_load(workspace, flaky):
    (report,) = workspace.lake().publish(
        flaky, [DATASET], keep=flaky.passenger_count.isNotNull()
    )
    assert (report.rows_read, report.rows_published) == (400, 300)
    assert_rows(workspace.lake().read(), [row for row in ROWS if row[1]])


def test_warehouse_append(workspace, flaky):
    assert fill_nulls_and_append(flaky, workspace.table("trips")) == AppendReport(
        400, 100, 0
    )
    assert workspace.table("trips").read().count() == 400


def test_append_to_partitioned_table(workspace, flaky):
    table = workspace.table("trips").create(flaky, Layout("time"))
    assert fill_nulls_and_append(flaky, table) == AppendReport(400, 100, 0)
    assert table.read().count() == 800


def test_staging(workspace, flaky):
    assert_rows(
        stage(flaky, dict(flaky.dtypes), workspace.path("staged"), files=3), ROWS
    )


def test_database_load(spark, workspace, flaky):
    database = workspace_database(spark, workspace)
    assert database.replace_table(flaky, "trips") == 400
    assert_rows(database.read_table("trips"), ROWS)
