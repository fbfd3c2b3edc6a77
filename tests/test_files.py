"""Tests for reading, restoring, validating and exporting source files."""

import gzip
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    count_spark_jobs,
    parquet_row_counts,
    collect_sorted,
    write_lines,
)
from tripyard.datasets import count_rows_by_dataset
from tripyard.jobs.lake_loads import clean_csv_months
from tripyard.jobs.quarantine import load_or_quarantine
from tripyard.jobs.staging import stage, stage_csv
from tripyard.operators.spread import TASKS_PER_GZIP_FILE
from tripyard.operators.time_parsing import TimeParser
from tripyard.plans import sql_parts, staging
from tripyard.plans.files import CSV_VALIDATE_QUARANTINE_SQL
from tripyard.services import FHV, YELLOW
from tripyard.session import core_count, create_local_df, scoped_settings
from tripyard.sources import csv_files
from tripyard.sources.deliveries import find_deliveries, detect_format, read_trips
from tripyard.sources.landing import restore_csv_files
from tripyard.sources.tables import load_lines
from tripyard.streaming.arrivals import watch_csv
from tripyard.streaming.sinks import StreamRun, await_queries
from tripyard.streaming.trip_streams import clean_into_lake
from tripyard.workspace import Workspace

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
EXPORT_SCHEMA = {"text": "string", "riders": "int"}
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 400,
    "spark.sql.files.openCostInBytes": 0,
}


def test_detects_format_from_file_name():
    assert {detect_format(name) for name in ("a.csv", "a.csv.gz", "a.csv/")} == {"csv"}
    assert {detect_format(name) for name in ("a.parquet", "a")} == {"parquet"}


def test_find_deliveries_raises_when_no_files_match(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_deliveries(spark, f"{tmp_path}/*.csv")


def test_csv_fields_map_to_schema_by_position(spark, tmp_path):
    path = tmp_path / "fhv_tripdata_2019-01 copy+1.csv.gz"
    write_lines(
        path,
        "Other,Names",
        "1.0, a ",
        "",
        '2,"b,""c"""',
        "3",
        "4,d,surplus",
        "Other,Names",
    )
    df = csv_files.read_with_schema(spark, [str(path)], {"n": "int", "text": "string"})
    assert_rows(
        df.select("n", "text"),
        [(1, " a "), (2, 'b,"c"'), (3, None), (4, "d"), (None, "Names")],
    )
    assert_rows(
        df.select("file_name", "dataset").distinct(),
        [(path.name, "fhv_tripdata_2019-01")],
    )


def test_timestamp_inference_is_opt_in(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "n,x,time", "1,1.5,2019-03-10 02:30:00")
    assert_rows(
        csv_files.read_inferred(spark, [str(tmp_path)]),
        [(1, 1.5, "2019-03-10 02:30:00")],
    )
    assert_rows(
        csv_files.read_inferred(spark, [str(tmp_path)], True),
        [(1, 1.5, datetime(2019, 3, 10, 2, 30))],
    )


def test_read_trips_handles_parquet_schema_drift(spark, tmp_path):
    for month, columns in enumerate(
        [{"riders": [1]}, {"Riders": [1.5]}, {"fee": [2.0]}, {"riders": [4]}], start=1
    ):
        pq.write_table(
            pa.table(columns), tmp_path / f"green_tripdata_2019-0{month}.parquet"
        )
    trips = read_trips(spark, f"{tmp_path}/green_*.parquet", {})
    expected = [(1.0, None), (1.5, None), (None, 2.0), (4.0, None)]
    assert_rows(
        trips,
        [
            (*row, f"green_tripdata_2019-0{month}")
            for month, row in enumerate(expected, start=1)
        ],
    )


def test_line_archive_round_trips_through_csv_files(spark, tmp_path, workspace):
    lines = [
        (name, n, f"line {n}" if n % 5 != 4 else "")
        for name in ("a b.csv", "c.csv.gz")
        for n in range(200)
    ]
    restore_csv_files(create_local_df(spark, lines[::-1], LINE_SCHEMA), str(tmp_path))
    assert (
        gzip.decompress((tmp_path / "c.csv.gz").read_bytes())
        == (tmp_path / "a b.csv").read_bytes()
    )
    with scoped_settings(spark, SMALL_SPLIT_CONF):
        assert_rows(
            csv_files.read_lines(
                spark, find_deliveries(spark, f"{tmp_path}/*"), workspace
            ),
            lines,
        )


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="is a path"):
        restore_csv_files(
            create_local_df(spark, [("../a.csv", 0, "n")], LINE_SCHEMA),
            str(tmp_path / "landing"),
        )
    assert list(tmp_path.rglob("*")) == [tmp_path / "landing"]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('ab é,"\\#\t\r\n'), min_size=10, max_size=30), st.booleans())
@example(["text", "", " ", '"', "\\", "#", "a\r\nb", "\r"], False)
@example(["text", "", " ", '"', "\\", "#", "a\r\nb", "\r"], True)
def test_csv_export_round_trips(spark, texts, header):
    timestamp = datetime(2019, 3, 10, 2, 30, 0, 123_456)
    df = create_local_df(
        spark,
        [(None, None), *((text, timestamp) for text in texts)],
        "text string, time timestamp_ntz",
    )
    with Workspace(spark) as workspace:
        csv_files.export_csv(df.repartition(3), workspace.path("export"), header)
        restored_df = csv_files.read_export(
            spark, workspace.path("export"), dict(df.dtypes), header
        )
        assert_rows(
            restored_df, [(text or None, time) for text, time in collect_sorted(df)]
        )


def test_staging_parses_export_only_once(spark, odd_dir, monkeypatch):
    parsed_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_row_count.add(len(batch))
            yield batch

    def read_and_count(*args):
        trips = csv_files.read_exported_months(*args)
        return trips.mapInArrow(count_rows, trips.schema)

    monkeypatch.setattr(staging, "read_exported_months", read_and_count)
    staged_df = staging.export_then_stage(spark, odd_dir)

    assert_matches_sql(staged_df, staging.EXPORT_THEN_STAGE_SQL, odd_dir)
    assert parsed_row_count.value == staged_df.count()
    file_counts = Counter(path.split("/")[-2] for path in staged_df.inputFiles())
    assert file_counts and file_counts == {
        month: 4 if "green" in month else 8 for month in file_counts
    }


def export_and_read(spark, workspace, rows, header=True):
    trips = workspace.materialize(
        create_local_df(spark, rows, "text string, riders double, dataset string")
    )
    observed_counts = csv_files.export_months(
        trips, EXPORT_SCHEMA, workspace.path("export"), header
    )
    return (
        csv_files.read_exported_months(
            spark, workspace.path("export"), EXPORT_SCHEMA, header
        ),
        observed_counts,
    )


@pytest.mark.parametrize("header", [False, True])
@pytest.mark.parametrize(
    "names", [["may", "may", "May", "007", " a/b=%20é "], []], ids=["odd", "empty"]
)
def test_observed_export_counts_trigger_no_spark_jobs(spark, workspace, names, header):
    rows = [
        (text, None, name)
        for name in names
        for text in (None, "", "two\nlines", "text", "text")
    ]
    exported_df, observed_counts = export_and_read(spark, workspace, rows, header)

    assert (
        count_spark_jobs(
            spark, lambda: count_rows_by_dataset(exported_df, observed_counts)
        )
        == 0
    )
    row_counts = count_rows_by_dataset(exported_df, observed_counts)
    assert list(row_counts.items()) == list(count_rows_by_dataset(exported_df).items())
    staged_df = stage(
        exported_df, EXPORT_SCHEMA, workspace.path("staged"), 2, sizes=row_counts
    )
    assert_rows(
        staged_df, [(text or None, riders, name) for text, riders, name in rows]
    )


def test_row_counts_fall_back_to_scan_above_observed_dataset_limit(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("tripyard.datasets.OBSERVED_DATASETS", 4)
    row_counts = {f"month {i}": i for i in range(1, 30)}
    rows = [
        ("text", 1.0, name)
        for name, n_rows in row_counts.items()
        for _ in range(n_rows)
    ]
    assert count_rows_by_dataset(*export_and_read(spark, workspace, rows)) == row_counts


@pytest.mark.parametrize("name", [None, ""])
def test_null_or_empty_dataset_names_are_counted_as_null(spark, workspace, name):
    assert count_rows_by_dataset(
        *export_and_read(spark, workspace, [("text", 1.0, name)] * 2)
    ) == {None: 2}


def test_text_to_parquet_preserves_strings_and_does_not_overwrite(spark, tmp_path):
    write_lines(tmp_path / "zones.csv", '"LocationID","Zone"', '007," two', 'lines "')
    args = spark, str(tmp_path / "zones.csv"), str(tmp_path / "out")
    assert_rows(csv_files.text_to_parquet(*args), [("007", " two\nlines ")])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        csv_files.text_to_parquet(*args)


def test_strict_load_splits_lines_into_accepted_and_quarantined(
    spark, odd_dir, workspace
):
    result = load_or_quarantine(
        load_lines(spark, odd_dir, "yellow_"),
        YELLOW.csv_schema,
        workspace.path("checked"),
    )
    accepted_sql = f"""
        FROM {sql_parts.csv_rows("yellow_", YELLOW.csv_schema)}
        ANTI JOIN ({CSV_VALIDATE_QUARANTINE_SQL}) USING (file_name, line_no)
    """
    assert_matches_sql(result.accepted, accepted_sql, odd_dir)
    assert not result.accepted.isEmpty()
    assert_rows(
        result.quarantined.select("reason").distinct(),
        [("bad_number",), ("bad_time",), ("cell_count",)],
    )


def test_time_parser_accepts_common_formats_and_counts_failures(spark):
    # The malformed timestamps are synthetic test data.
    cases = {
        "2019-03-10T02:30:21.25Z": datetime(2019, 3, 10, 2, 30, 21, 250_000),
        " 2019-03-07 16:05+02:00": datetime(2019, 3, 7, 16, 5),
        "2019-03-07": datetime(2019, 3, 7),
        "03/07/2019 12:05:23 AM": datetime(2019, 3, 7, 0, 5, 23),
        "03/07/2019 12:05:23 PM": datetime(2019, 3, 7, 12, 5, 23),
        "3/7/2019 23:05": datetime(2019, 3, 7, 23, 5),
        "12/31/2019": datetime(2019, 12, 31),
        None: None,
        **dict.fromkeys(
            [
                "2019-02-30 10:15:00",
                "13/01/2019",
                "03/07/2019 13:05:23 PM",
                "2019",
                "N/A",
                "0000-01-01",
            ]
        ),
    }
    raw_df = create_local_df(
        spark,
        zip(cases, cases),
        f"text string, {FHV.pickup} string, {FHV.dropoff} string",
    )
    parser = TimeParser(FHV, any_format=True)
    assert {
        text: timestamp for text, timestamp, _ in parser.apply(raw_df).collect()
    } == cases
    assert parser.report() == {FHV.pickup: 6, FHV.dropoff: 0}


def test_staging_parses_exported_timestamps_when_lenient_and_logs_nulls_when_strict(
    spark, workspace, caplog
):
    timestamp = datetime(2019, 3, 10, 2, 30, 0, 1)
    path = workspace.path("fhv_tripdata_2019-03.csv")
    csv_files.export_csv(
        create_local_df(spark, [("B1", timestamp)], "base string, time timestamp_ntz"),
        path,
    )

    assert_rows(
        stage_csv(spark, path, FHV, workspace.path("any"), any_time_format=True).select(
            FHV.pickup
        ),
        [(timestamp,)],
    )
    assert "became null" not in caplog.text
    assert_rows(
        stage_csv(spark, path, FHV, workspace.path("strict")).select(FHV.pickup),
        [(None,)],
    )
    assert "became null: {'pickup_datetime': 1" in caplog.text


@pytest.mark.parametrize("as_stream", [False, True])
def test_lake_load_limits_task_skew_for_large_gzip_file(
    spark, workspace, tmp_path, as_stream
):
    write_lines(
        tmp_path / "fhv_tripdata_2019-01_big.csv.gz",
        "header",
        *(f"B{n},,,{n % 263}" for n in range(400_000)),
    )
    for number in range(12):
        write_lines(
            tmp_path / f"fhv_tripdata_2019-01_{number}.csv.gz",
            "header",
            *["B1"] * 1_000,
        )
    lake = workspace.lake()
    if as_stream:
        await_queries(
            clean_into_lake(
                watch_csv(spark, str(tmp_path), FHV),
                lake,
                StreamRun(workspace.path("checkpoint")),
            )
        )
    else:
        clean_csv_months(str(tmp_path), lake, ["fhv"])

    rows_per_task = parquet_row_counts(lake.root).values()
    assert sum(rows_per_task) == 412_000
    assert max(rows_per_task) <= 2 * 412_000 / min(
        core_count(spark), TASKS_PER_GZIP_FILE
    )


def test_staging_limits_task_skew_for_large_gzip_file(
    spark, workspace, tmp_path, monkeypatch
):
    write_lines(
        tmp_path / "fhv_tripdata_2019-01_big.csv.gz",
        "header",
        *(f"B{n},,,{n % 263}" for n in range(400_000)),
    )
    for number in range(12):
        write_lines(
            tmp_path / f"fhv_tripdata_2019-01_{number}.csv.gz",
            "header",
            *["B1"] * 1_000,
        )
    rows_per_task = {}
    original_apply = TimeParser.apply

    def count_and_parse(parser, raw_df):
        rows_per_task.update(raw_df.groupBy(F.spark_partition_id()).count().collect())
        return original_apply(parser, raw_df)

    monkeypatch.setattr(TimeParser, "apply", count_and_parse)
    stage_csv(spark, f"{tmp_path}/*", FHV, workspace.path("staged"), files=4)

    rows_per_file = parquet_row_counts(workspace.path("staged")).values()
    assert (
        sum(rows_per_file) == 412_000
        and len(rows_per_file) == 4
        and max(rows_per_file) < 103_100
    )
    assert max(rows_per_task.values()) <= 2 * 412_000 / min(
        core_count(spark), TASKS_PER_GZIP_FILE
    )


def test_header_only_file_loads_and_stages_zero_rows(spark, workspace, tmp_path):
    write_lines(tmp_path / "fhv_tripdata_2019-01.csv.gz", "header")
    assert stage_csv(spark, f"{tmp_path}/*", FHV, workspace.path("staged")).isEmpty()
    assert [
        report.rows_read
        for report in clean_csv_months(str(tmp_path), workspace.lake(), ["fhv"])
    ] == [0]
