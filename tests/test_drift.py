"""Tests that every Parquet reader handles schema drift and that appends never truncate values."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, data_dir, parquet_row_counts
from tripyard.plans.files import UNION_DRIFTING_SCHEMAS_SQL
from tripyard.services import FHV
from tripyard.session import create_local_df
from tripyard.sources.deliveries import read_trips
from tripyard.sources.external import define_parquet_table
from tripyard.sources.warehouse import Layout
from tripyard.streaming.arrivals import watch_parquet
from tripyard.streaming.sinks import StreamRun, append_rows, await_queries
from tripyard.streaming.trip_streams import append_new_trips

JANUARY = "green_tripdata_2019-01"
FEBRUARY = "green_tripdata_2019-02"
FILES = {
    f"{JANUARY}_a.parquet": {"riders": [1]},
    f"{JANUARY}_b.parquet": {"Riders": [2], "airport_fee": [1.25]},
    f"{JANUARY}_c.parquet": {"riders": [2.5, 3.0]},
    f"{FEBRUARY}.parquet": {"riders": pa.array([4], pa.int32())},
}
ROWS = [(1.0, None), (2.0, 1.25), (2.5, None), (3.0, None), (4.0, None)]
ROWS_WITH_DATASET = [
    (*row, dataset) for row, dataset in zip(ROWS, [JANUARY] * 4 + [FEBRUARY])
]


@pytest.fixture
def landing(tmp_path):
    for file_name, columns in FILES.items():
        pq.write_table(pa.table(columns), tmp_path / file_name)
    return str(tmp_path)


@pytest.mark.parametrize("pattern", ["", "/green_*.parquet"])
def test_directory_or_glob_read_merges_schemas(spark, landing, pattern):
    assert_rows(read_trips(spark, landing + pattern, {}), ROWS_WITH_DATASET)


def test_includes_column_present_only_in_second_file_of_month(
    spark, workspace, landing
):
    assert_rows(
        read_trips(spark, f"{landing}/*_[ab].parquet", {}), ROWS_WITH_DATASET[:2]
    )
    assert_rows(
        define_parquet_table(
            workspace.table("trips"), f"{landing}/*_[ab].parquet"
        ).read(),
        ROWS[:2],
    )


def test_external_table_merges_schemas_and_keeps_files_on_drop(
    spark, workspace, landing
):
    for _ in range(2):
        table = define_parquet_table(workspace.table("trips"), landing)
    assert_rows(spark.sql(f"SELECT * FROM {table.name}"), ROWS)
    table.drop()
    assert [
        entry
        for entry in spark.catalog.listTables(workspace.database())
        if not entry.isTemporary
    ] == []
    assert len(parquet_row_counts(landing)) == len(FILES)


def test_stream_merges_schemas(spark, workspace, landing):
    table = workspace.table("trips")
    await_queries(
        append_rows(
            watch_parquet(spark, landing, files_per_batch=3),
            table,
            StreamRun(workspace.path("progress")),
        )
    )
    assert_rows(table.read(), ROWS_WITH_DATASET)


def test_restarted_stream_deduplicates_trips_across_schema_drift(
    spark, workspace, tmp_path
):
    table = workspace.table("trips")
    pickup_time = datetime(2019, 3, 10, 2, 30)
    for file_index, columns in enumerate(
        [{"riders": [1, 2]}, {"riders": [2.0, 2.5], "fee": [None, 1.0]}]
    ):
        pq.write_table(
            pa.table({FHV.pickup: [pickup_time] * 2, **columns}),
            tmp_path / f"{file_index}.parquet",
        )
        await_queries(
            append_new_trips(
                watch_parquet(spark, str(tmp_path)),
                FHV,
                table,
                StreamRun(workspace.path("progress")),
            )
        )
    assert_rows(
        table.read(),
        [(pickup_time, 1.0, None), (pickup_time, 2.0, None), (pickup_time, 2.5, 1.0)],
    )


@pytest.mark.parametrize("layout", [None, Layout("time")])
def test_append_widens_schema_or_rejects_lossy_cast(spark, workspace, layout):
    timestamp = datetime(2019, 1, 1)
    table = workspace.table("trips").create(
        create_local_df(spark, [(timestamp, 5)], "time timestamp_ntz, Fare bigint"),
        layout,
    )
    fractional_fare_df = create_local_df(
        spark, [(timestamp, 5.76)], "time timestamp_ntz, fare double"
    )
    with pytest.raises(ValueError, match="would cut values"):
        table.append(fractional_fare_df)

    counts_before = parquet_row_counts(workspace.path("warehouse"))
    table.append_widening(
        create_local_df(
            spark, [(timestamp, 6, "x")], "time timestamp_ntz, fare int, note string"
        )
    )
    assert (
        counts_before.items() < parquet_row_counts(workspace.path("warehouse")).items()
    )
    assert_rows(
        table.append_widening(fractional_fare_df).read(),
        [(timestamp, 5.0, None), (timestamp, 6.0, "x"), (timestamp, 5.76, None)],
    )
    assert table.layout() == layout
