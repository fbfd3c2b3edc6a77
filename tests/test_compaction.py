"""Tests that compaction rewrites data files without changing the table's rows."""

import shutil
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import assert_rows, parquet_row_counts
from tripyard.jobs.compaction import compact_table
from tripyard.session import create_local_df
from tripyard.sources.warehouse import Layout, Table

TIDY, SCATTERED, OVERSIZED = (datetime(2019, 6, day) for day in (1, 2, 3))
LOADS = [
    [(TIDY, 1), *[(SCATTERED, 7)] * 4, (None, 1), *((OVERSIZED, n) for n in range(11))],
    [*[(SCATTERED, 7)] * 3, (None, None)],
    [(SCATTERED, n) for n in range(3)],
]


@pytest.fixture
def table(spark, workspace):
    table = workspace.table("trips")
    for rows in LOADS:
        table.append(
            create_local_df(spark, rows, "time timestamp_ntz, vendor int"),
            Layout("time", cluster_by=("vendor",)),
        )
    return table


def data_file_row_counts(table):
    return {
        path: n
        for path, n in parquet_row_counts(table.location()).items()
        if path.startswith("partition_day=")
    }


def test_minimizes_file_count_and_skips_already_compact_partitions(table):
    counts_before = data_file_row_counts(table)
    expected_file_counts = [
        (date(2019, 6, 1), 1, 1),
        (date(2019, 6, 2), 3, 2),
        (date(2019, 6, 3), 1, 3),
        (None, 2, 1),
    ]
    assert_rows(compact_table(table, rows_per_file=5), expected_file_counts)

    counts_after = data_file_row_counts(table)
    counts_by_partition = defaultdict(list)
    for path, n_rows in counts_after.items():
        counts_by_partition[path.split("/")[0]].append(n_rows)
    assert sorted(map(sorted, counts_by_partition.values())) == [
        [1],
        [1, 5, 5],
        [2],
        [5, 5],
    ]
    assert [
        path.split("/")[0] for path in counts_before.keys() & counts_after.keys()
    ] == ["partition_day=2019-06-01"]
    assert_rows(table.read(), sum(LOADS, []))
    assert (
        compact_table(table, rows_per_file=5)
        .filter("files_before != files_after")
        .isEmpty()
    )
    assert parquet_row_counts(table.location()) == counts_after


def test_rerun_restores_partition_lost_in_interrupted_swap(table, monkeypatch):
    def delete_partition_and_fail(*_):
        shutil.rmtree(
            Path(table.location().removeprefix("file:"), "partition_day=2019-06-02")
        )
        raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Table, "repack_periods", delete_partition_and_fail)
        compact_table(table)
    for _ in range(2):
        assert_rows(compact_table(table).select("files_after"), [(1,)] * 4)
        assert_rows(table.read(), sum(LOADS, []))
