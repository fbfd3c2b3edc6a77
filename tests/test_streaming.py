"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and failures."""

import os
import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import GroupedData

from tests.support import (
    assert_matches_sql,
    assert_rows,
    parquet_row_counts,
    get_physical_plan,
    collect_sorted,
    write_lines,
)
from tripyard.jobs.lake_loads import publish_trips
from tripyard.models.linear import Formula, LinearModel
from tripyard.models.store import ModelStore
from tripyard.operators.spread import LOT
from tripyard.plans import streams
from tripyard.plans.inputs import load_zones
from tripyard.services import FHV, FHVHV, GREEN, YELLOW
from tripyard.session import create_local_df
from tripyard.sources.tables import load_table, table_path
from tripyard.sources.warehouse import Layout, Table
from tripyard.streaming import trip_streams
from tripyard.streaming.arrivals import watch_csv, watch_parquet
from tripyard.streaming.sinks import StreamRun, append_deduplicated_batch, await_queries


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def stream_with_restart_and_replay(
    spark, work_dir: Path, source_path: str, start_query
) -> None:
    """Stream a table's rows in random order from three files, forcing restarts and batch replays."""
    table = pq.read_table(source_path)
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    (work_dir / "in").mkdir()

    def run_stream():
        trips = watch_parquet(spark, str(work_dir / "in"), files_per_batch=1)
        await_queries(start_query(trips, StreamRun(str(work_dir / "checkpoint"))))

    for parts in ([0, 1], [2]):
        for part in parts:
            pq.write_table(
                table.take(shuffled_indices[part::3]),
                work_dir / "in" / f"{part}.parquet",
            )
        run_stream()
        delete_last_commit(work_dir / "checkpoint")
    run_stream()


@pytest.mark.parametrize(
    "job, service, sql",
    [
        (trip_streams.keep_daily_counts, FHV, streams.STREAM_DAILY_TRIP_COUNTS_SQL),
        (
            trip_streams.keep_monthly_revenue,
            YELLOW,
            streams.STREAM_MONTHLY_ZONE_REVENUE_SQL,
        ),
        (trip_streams.append_new_trips, GREEN, streams.STREAM_APPEND_NEW_TRIPS_SQL),
    ],
    ids=["daily counts", "monthly revenue", "new trips"],
)
def test_results_match_sql_after_restart_and_replay(
    spark, workspace, odd_dir, tmp_path, job, service, sql
):
    table = workspace.table("result")
    source_path = table_path(odd_dir, f"{service.name}_trips")
    stream_with_restart_and_replay(
        spark, tmp_path, source_path, lambda trips, run: job(trips, service, table, run)
    )
    assert_matches_sql(table.read(), sql, odd_dir)


def test_enriched_trips_are_appended_once_and_orphan_files_are_ignored(
    spark, workspace, odd_dir, tmp_path
):
    table = workspace.table("result")
    zones = load_zones(spark, odd_dir)

    def start_query(trips, run):
        return trip_streams.append_enriched(trips, FHVHV, zones, table, run)

    stream_with_restart_and_replay(
        spark, tmp_path, table_path(odd_dir, "fhvhv_trips"), start_query
    )
    table_dir = Path(workspace.path("warehouse/result").removeprefix("file:"))
    shutil.copy(
        next(table_dir.glob("part-*")), table_dir / "part-of-a-lost-task.parquet"
    )
    assert_matches_sql(table.read(), streams.STREAM_ENRICH_ZONES_SQL, odd_dir)


def test_counted_and_quarantined_trips_sum_to_input_count(
    spark, workspace, odd_dir, tmp_path
):
    counts_table = workspace.table("counts")
    quarantine_table = workspace.table("set_aside")

    def start_query(trips, run):
        return trip_streams.maintain_hourly_counts(
            trips, FHVHV, counts_table, quarantine_table, run
        )

    stream_with_restart_and_replay(
        spark, tmp_path, table_path(odd_dir, "fhvhv_trips"), start_query
    )
    assert_matches_sql(
        counts_table.read(), streams.STREAM_HOURLY_ZONE_TRIPS_SQL, odd_dir
    )
    n_counted = sum(row.n_trips for row in counts_table.read().collect())
    assert (
        n_counted + quarantine_table.read().count()
        == load_table(spark, odd_dir, "fhvhv_trips").count()
    )
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_scored_trips_are_appended_once(spark, workspace, odd_dir, tmp_path):
    table = workspace.table("scored")
    store = ModelStore(spark, workspace.path("models"))
    store.save("flat", LinearModel(Formula("tip_amount"), 2.0, {}, {}, {}))

    def start_query(trips, run):
        return trip_streams.append_predicted_tips(
            trips, GREEN, store, "flat", table, run
        )

    stream_with_restart_and_replay(
        spark, tmp_path, table_path(odd_dir, "green_trips"), start_query
    )
    n_trips = load_table(spark, odd_dir, "green_trips").count()
    assert_rows(table.read().select("predicted_tip_amount"), [(2.0,)] * n_trips)


def test_upsert_recovers_from_crash_without_data_loss(
    spark, workspace, tmp_path, monkeypatch
):
    table = workspace.table("counts")
    run = StreamRun(workspace.path("checkpoint"))
    january_dir = Path(
        workspace.path("warehouse/counts/partition_month=2019-01-01").removeprefix(
            "file:"
        )
    )

    def ingest_trips(*days):
        trips = create_local_df(
            spark,
            [(datetime(2019, *day),) for day in days],
            "pickup_datetime timestamp_ntz",
        )
        trips.coalesce(1).write.parquet(str(tmp_path), "append")
        await_queries(
            trip_streams.keep_daily_counts(
                watch_parquet(spark, str(tmp_path)), FHV, table, run
            )
        )

    def delete_partition_and_fail(*_):
        shutil.rmtree(january_dir)
        raise OSError("crash")

    ingest_trips((1, 1), (1, 2), (2, 1))
    february_counts = parquet_row_counts(
        january_dir.with_name("partition_month=2019-02-01")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(Table, "replace_periods", delete_partition_and_fail)
        ingest_trips((1, 2))
    ingest_trips()

    assert_rows(
        table.read(),
        [
            (datetime(2019, 1, 1), 1),
            (datetime(2019, 1, 2), 2),
            (datetime(2019, 2, 1), 1),
        ],
    )
    assert (
        parquet_row_counts(january_dir.with_name("partition_month=2019-02-01"))
        == february_counts
    )


def test_rows_in_unregistered_partition_are_not_duplicated_after_crash(
    spark, workspace, tmp_path
):
    trips = create_local_df(
        spark,
        [(datetime(2019, 1, day),) for day in (1, 2)],
        "pickup_datetime timestamp_ntz",
    )
    table = workspace.table("trips").create(trips.limit(0), Layout(FHV.pickup, "month"))
    trips.limit(1).write.parquet(
        workspace.path("warehouse/trips/partition_month=2019-01-01")
    )
    trips.write.parquet(str(tmp_path), "append")

    stream_df = watch_parquet(spark, str(tmp_path))
    run = StreamRun(workspace.path("checkpoint"))
    await_queries(trip_streams.append_new_trips(stream_df, FHV, table, run))
    assert_rows(table.read(), collect_sorted(trips))


@pytest.mark.parametrize("is_hashed", [False, True])
def test_removes_duplicates_with_and_without_stored_hashes(spark, workspace, is_hashed):
    ts = datetime(2001, 1, 1)
    schema = "time timestamp_ntz, fare double, tip double"
    table = workspace.table("trips").create(
        create_local_df(spark, [], schema), Layout("time", is_hashed=is_hashed)
    )
    first_batch = [(ts, 0.0), (None, None)]
    second_batch = [(ts, -0.0), (None, None), (ts, None), (ts, None)]
    for rows in (first_batch, second_batch, [(ts, None, 0.0)], []):
        append_deduplicated_batch(create_local_df(spark, rows, schema), table)
    assert_rows(
        table.read(),
        [(ts, 0.0, None), (None, None, None), (ts, None, None), (ts, None, 0.0)],
    )


def test_batch_is_cached_and_counted_once(spark, workspace, monkeypatch):
    old_ts = datetime(2001, 1, 1)
    new_ts = datetime(2036, 2, 7)
    schema = "time timestamp_ntz, flag string"
    existing_rows = [(old_ts, "N"), (None, None)]
    new_rows = [(old_ts, "n"), (old_ts, None), (None, ""), (new_ts, "N")]
    table = workspace.table("trips").create(
        create_local_df(spark, existing_rows, schema), Layout("time", is_hashed=True)
    )
    count_calls = []
    plans = []
    original_count = GroupedData.count
    original_insert = Table._insert

    def spy_count(grouped_data):
        count_calls.append(grouped_data)
        return original_count(grouped_data)

    def spy_insert(target, rows, overwrite):
        plans.append(get_physical_plan(rows))
        original_insert(target, rows, overwrite)

    monkeypatch.setattr(GroupedData, "count", spy_count)
    monkeypatch.setattr(Table, "_insert", spy_insert)
    append_deduplicated_batch(
        create_local_df(spark, (existing_rows + new_rows) * 2, schema), table
    )

    (plan,) = plans
    assert_rows(table.read(), existing_rows + new_rows)
    assert len(count_calls) == 1 and plan.count("InMemoryRelation") == 1


def test_redelivering_skewed_days_appends_only_new_trips(spark, workspace):
    def make_duplicated_trips(n_trips):
        distinct_df = spark.range(n_trips).selectExpr(
            "id", "IF(id % 2 = 0, TIMESTAMP_NTZ '2019-01-01', NULL) AS time"
        )
        return distinct_df.union(distinct_df)

    table = workspace.table("trips").create(
        make_duplicated_trips(0), Layout("time", is_hashed=True)
    )
    for n_trips in (3 * LOT, 3 * LOT, 3 * LOT + 5):
        append_deduplicated_batch(make_duplicated_trips(n_trips), table)
        assert_rows(
            table.read().selectExpr("count(*)", "count(DISTINCT id)"),
            [(n_trips, n_trips)],
        )


def test_late_trip_deduplication_reads_only_hashes_in_matching_partition(
    spark, workspace, tmp_path
):
    table = workspace.table("trips")
    run = StreamRun(workspace.path("checkpoint"))
    trips = create_local_df(
        spark,
        [(datetime(2019, 1, day),) for day in (1, 2)],
        "pickup_datetime timestamp_ntz",
    )
    trips.write.parquet(str(tmp_path), "append")
    await_queries(
        trip_streams.append_new_trips(
            watch_parquet(spark, str(tmp_path)), FHV, table, run
        )
    )
    # Corrupt another day's partition in the same month so that the test fails if its files are read.
    for file in Path(
        table.location().removeprefix("file:"), "partition_day=2019-01-02"
    ).glob("*.parquet"):
        file.write_text("not Parquet")

    late_trips = create_local_df(
        spark,
        [(datetime(2019, 1, 1, hour),) for hour in (0, 5)],
        "pickup_datetime timestamp_ntz",
    )
    append_deduplicated_batch(late_trips, table)
    assert_rows(table.read_alongside(late_trips), collect_sorted(late_trips))
    assert "ReadSchema: struct<row_hash:" in get_physical_plan(
        table.hashes_alongside(late_trips)
    )


def test_running_stream_appends_each_new_file_to_its_monthly_dataset(
    spark, workspace, tmp_path
):
    lake = workspace.lake()
    dataset = "yellow_tripdata_2021-01"

    def write_input_file(name, *passenger_counts):
        write_lines(
            tmp_path / "outside" / name,
            "header",
            *(f"1,,,{count}" for count in passenger_counts),
        )
        (tmp_path / "outside" / name).rename(tmp_path / name)

    def start_query(trigger_interval=None):
        run = StreamRun(workspace.path("checkpoint"), trigger_interval)
        return trip_streams.clean_into_lake(
            watch_csv(spark, str(tmp_path), YELLOW), lake, run
        )

    query = start_query("100 milliseconds")
    try:
        write_input_file(f"{dataset}_0.csv.gz", 1, 0)
        write_input_file("green_tripdata_2021-01_0.csv", 5)
        query.processAllAvailable()
    finally:
        query.stop()
    write_input_file(f"{dataset}_1.csv", 2)
    old_mtime = datetime(2021, 2, 1).timestamp()
    os.utime(tmp_path / f"{dataset}_1.csv", (old_mtime, old_mtime))
    await_queries(start_query())

    dataset_dir = Path(lake.folder(dataset).removeprefix("file:"))
    shutil.copy(
        next(dataset_dir.glob("part-*.gz.parquet")),
        dataset_dir / "part-of-a-lost-task.parquet",
    )
    assert_rows(
        lake.read().select("dataset", "passenger_count"), [(dataset, 1), (dataset, 2)]
    )
    with pytest.raises(ValueError, match="written by a stream"):
        publish_trips(lake.read(), lake)


def test_stream_rejects_lake_with_batch_loaded_months(spark, workspace, tmp_path):
    lake = workspace.lake()
    run = StreamRun(workspace.path("checkpoint"))
    publish_trips(
        create_local_df(
            spark, [(1, "yellow_tripdata_2021-01")], "vendorid int, dataset string"
        ),
        lake,
    )
    with pytest.raises(ValueError, match="batch loads"):
        trip_streams.clean_into_lake(watch_csv(spark, str(tmp_path), YELLOW), lake, run)
