"""Tests for the data lake and its load jobs."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_rows, parquet_row_counts, collect_sorted, write_lines
from tripyard.datasets import build_dataset_names
from tripyard.jobs import lake_loads, warehouse_loads
from tripyard.jobs.backfill import Backfill
from tripyard.jobs.enrichment import enrich_to_parquet, enrich_to_table
from tripyard.jobs.staging import stage
from tripyard.jobs.warehouse_loads import AppendReport
from tripyard.operators import spread
from tripyard.session import create_local_df
from tripyard.sources.deliveries import read_trips
from tripyard.sources.lake import Lake
from tripyard.sources.tables import table_path

JANUARY, FEBRUARY, MARCH = build_dataset_names(["yellow"], [2021], [1, 2, 3])
TRIP_SCHEMA = "passenger_count double, total_amount double, dataset string"


def write_landing_csv(landing_dir, file_name, *passenger_counts):
    lines = (
        f"1,2021-01-01 10:00:00,2021-01-01 10:10:00,{count}"
        for count in passenger_counts
    )
    write_lines(landing_dir / file_name, "header", *lines)


def test_clean_csv_months_reports_row_counts_and_writes_gzip(spark, tmp_path):
    write_landing_csv(tmp_path / "in", f"{JANUARY}_0.csv.gz", 1, 0, "")
    write_landing_csv(tmp_path / "in", f"{JANUARY}_1.csv", "0.0", "2.0")
    write_landing_csv(tmp_path / "in", f"{FEBRUARY}_0.csv", 1)
    lake = Lake(spark, (tmp_path / "lake").as_uri())

    (report,) = lake_loads.clean_csv_months(
        str(tmp_path / "in"), lake, ["yellow", "green"], [2021], [1, 3]
    )

    assert (report.dataset, report.rows_read, report.rows_published) == (JANUARY, 5, 3)
    assert sum(parquet_row_counts(report.path).values()) == 3 and lake.datasets() == [
        JANUARY
    ]
    for file in parquet_row_counts(lake.root):
        assert (
            pq.read_metadata(tmp_path / "lake" / file)
            .row_group(0)
            .column(0)
            .compression
            == "GZIP"
        )


def test_rerun_overwrites_only_selected_partitions_even_with_empty_output(
    workspace, tmp_path
):
    lake = workspace.lake()
    for dataset in (JANUARY, FEBRUARY, MARCH):
        write_landing_csv(tmp_path, f"{dataset}.csv", 1)
    lake_loads.clean_csv_months(str(tmp_path), lake, ["yellow"])
    march_counts = parquet_row_counts(lake.folder(MARCH))

    write_landing_csv(tmp_path, f"{JANUARY}.csv", 2, 3)
    write_landing_csv(tmp_path, f"{FEBRUARY}.csv", 0)
    lake_loads.clean_csv_months(str(tmp_path), lake, ["yellow"], [2021], [1, 2])

    assert_rows(
        lake.read().select("dataset", "passenger_count"),
        [(JANUARY, 2), (JANUARY, 3), (MARCH, 1)],
    )
    assert parquet_row_counts(lake.folder(MARCH)) == march_counts


def test_header_only_month_reports_zero_rows(workspace, tmp_path):
    write_landing_csv(tmp_path, f"{JANUARY}.csv")
    (report,) = lake_loads.land_csv_months(str(tmp_path), workspace.lake(), ["yellow"])
    assert (report.rows_read, report.rows_published) == (0, 0)


def test_row_counts_are_exact_for_many_months(spark, workspace):
    datasets = build_dataset_names(["green"], range(2015, 2020), range(1, 13))
    rows = [
        (float(n % 2), 1.0, dataset)
        for index, dataset in enumerate(datasets)
        for n in range(index + 1)
    ]
    reports = lake_loads.publish_trips(
        create_local_df(spark, rows, TRIP_SCHEMA), workspace.lake(), clean=True
    )
    assert [(report.rows_read, report.rows_published) for report in reports] == [
        (n, n // 2) for n in range(1, 61)
    ]


def test_publish_rejects_trips_without_dataset(spark, workspace):
    with pytest.raises(ValueError, match="no dataset"):
        lake_loads.publish_trips(
            create_local_df(spark, [(1.0, 5.0, "")], TRIP_SCHEMA), workspace.lake()
        )


def test_failed_load_leaves_existing_partitions_unchanged(spark, workspace):
    lake = workspace.lake()
    trips = create_local_df(
        spark, [(1.0, 5.0, JANUARY), (2.0, 5.0, FEBRUARY)], TRIP_SCHEMA
    )
    lake_loads.publish_trips(trips, lake)
    counts_before = parquet_row_counts(lake.root)
    failing_expr = F.expr("IF(passenger_count = 2, raise_error('lost'), 9D)")
    failing_df = trips.repartition(2).withColumn("total_amount", failing_expr)
    with pytest.raises(Exception, match="lost"):
        lake.publish(failing_df, [JANUARY, FEBRUARY])
    assert {
        name: n
        for name, n in parquet_row_counts(lake.root).items()
        if name.startswith("dataset=")
    } == counts_before


def test_read_prunes_partitions_by_pattern(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake_loads.publish_trips(
        create_local_df(spark, [(1.0, 5.0, JANUARY)], TRIP_SCHEMA), lake
    )
    # This file is deliberately corrupt, so the read fails if its partition is scanned.
    write_lines(
        tmp_path / "dataset=green_tripdata_2021-01" / "part-0.parquet", "not Parquet"
    )

    assert_rows(lake.read(["yellow_*-01", "fhv_*"]), [(1.0, 5.0, JANUARY)])
    assert lake.read(["fhv_*"], {"n": "int"}).isEmpty()
    with pytest.raises(FileNotFoundError):
        lake.read(["fhv_*"])


def test_read_merges_schemas_across_partitions(spark, workspace):
    lake = workspace.lake()
    lake_loads.publish_trips(
        create_local_df(spark, [(1, JANUARY)], "riders int, dataset string"), lake
    )
    lake_loads.publish_trips(
        create_local_df(
            spark, [(1.5, 2, FEBRUARY)], "riders double, fee int, dataset string"
        ),
        lake,
    )
    assert_rows(lake.read(), [(1.0, None, JANUARY), (1.5, 2, FEBRUARY)])
    assert_rows(
        read_trips(spark, lake.folder("yellow_*"), {}), collect_sorted(lake.read())
    )


def test_backfill_resumes_after_failure(spark, workspace):
    completed = "green_tripdata_2019-01"
    empty = "green_tripdata_2019-02"
    pending = "green_tripdata_2020-01"
    rows = [
        (1.0, 5.0, completed),
        (math.nan, math.nan, completed),
        (0.0, 1.0, empty),
        (1.0, 7.0, pending),
        (1.0, 7.0, pending),
    ]
    trips = workspace.materialize(create_local_df(spark, rows, TRIP_SCHEMA))
    lake = workspace.lake()
    failing_df = trips.withColumn(
        "total_amount",
        F.expr(f"IF(dataset = '{pending}', raise_error('lost'), total_amount)"),
    )
    with pytest.raises(Exception, match="lost"):
        Backfill(lake).run([failing_df])
    trips.drop("dataset").limit(1).write.parquet(lake.folder(pending))
    completed_counts = parquet_row_counts(lake.folder(completed))

    assert Backfill(lake).run([trips]) == [pending]
    assert Backfill(lake).run([trips]) == []
    assert_rows(
        Backfill(lake).report(),
        [(completed, 1, 2, 5.0), (empty, 1, 0, None), (pending, 2, 2, 14.0)],
    )
    assert parquet_row_counts(lake.folder(completed)) == completed_counts


def test_warehouse_load_reports_row_counts_per_stage(workspace, tmp_path):
    write_landing_csv(tmp_path, f"{JANUARY}.csv", 1, 0, "", "N/A")
    lake = workspace.lake()
    table = workspace.table("trips")

    (lake_report,), append_report = warehouse_loads.load_csv_through_lake(
        str(tmp_path), lake, table, "yellow"
    )

    assert (lake_report.rows_read, lake_report.rows_published, append_report) == (
        4,
        3,
        AppendReport(3, 2, 0),
    )
    assert (
        warehouse_loads.append_lake_months(lake, table, "yellow", [2021], [1])
        == append_report
    )
    assert (
        warehouse_loads.append_lake_months(lake, table, "yellow", [2021], [2])
        == AppendReport()
    )
    assert_rows(table.read().select("passenger_count"), [(1,), (0,), (0,)] * 2)


def file_sizes_by_month(folder):
    row_counts = defaultdict(list)
    for path, n_rows in parquet_row_counts(folder).items():
        row_counts[path.split("/")[0].removeprefix("dataset=")].append(n_rows)
    return row_counts


def test_staging_balances_files_per_month_even_with_duplicate_rows(spark, workspace):
    trips = spark.range(0, 3_000, 1, 3).selectExpr(
        "IF(id % 2 = 0, 0, id) AS n", "IF(id % 2 = 0, 'a', 'b') AS dataset"
    )
    staged_df = stage(trips, {"n": "int"}, workspace.path("staged"), files=12)

    assert collect_sorted(staged_df) == collect_sorted(trips)
    for row_counts in file_sizes_by_month(workspace.path("staged")).values():
        assert len(row_counts) == 12 and max(row_counts) - min(row_counts) <= 3


@pytest.mark.parametrize("rows_per_file, large_files", [(None, 2), (100, 10)])
def test_large_month_gets_more_files_only_when_rows_per_file_is_set(
    spark, workspace, monkeypatch, rows_per_file, large_files
):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 50)
    trips = spark.range(1_100).selectExpr(
        "id AS n", "IF(id < 100, 'small', 'large') AS dataset"
    )
    stage(
        trips,
        {"n": "int"},
        workspace.path("staged"),
        files=2,
        rows_per_file=rows_per_file,
    )
    file_counts = {
        month: len(row_counts)
        for month, row_counts in file_sizes_by_month(workspace.path("staged")).items()
    }
    assert file_counts == {"small": 2, "large": large_files}


def test_enrichment_accepts_csv_zone_lookup_and_does_not_overwrite(
    spark, odd_dir, tmp_path, workspace
):
    write_lines(
        tmp_path / "zones.csv", '"LocationID","Borough","Zone"', '7,"Queens","Astoria"'
    )
    args = spark, table_path(odd_dir, "green_trips"), str(tmp_path / "zones.csv")

    enriched_df = enrich_to_parquet(*args, workspace.path("out"))
    row_counts = parquet_row_counts(workspace.path("out")).values()
    assert len(row_counts) == 4 and max(row_counts) - min(row_counts) <= 1
    assert_rows(enriched_df.select("puzone").distinct(), [("Astoria",), (None,)])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        enrich_to_parquet(*args, workspace.path("out"))

    assert (
        enrich_to_table(*args, workspace.table("named")).read().count()
        == enriched_df.count()
    )
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_ALREADY_EXISTS"):
        enrich_to_table(*args, workspace.table("named"))
