"""Compaction of the small files that repeated appends and late-arriving trips create in a partitioned table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import create_local_df
from tripyard.sources.storage import ScratchFolder, Storage
from tripyard.sources.warehouse import Period, Table

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

_COPY_PREFIX = "_compacting"


def compact_table(table: Table, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite each partition into the fewest files of at most ``rows_per_file`` rows, skipping any already compacted.

    Returns each partition's ``period``, ``files_before`` and ``files_after``.

    Overwriting a partition is not atomic, so its rows are first backed up to a hidden directory under the table. If
    compaction is interrupted, rerun it to restore any lost rows before another job rewrites the table.
    """
    _recover_interrupted_compaction(table)
    stats_before = _get_partition_file_stats(table, rows_per_file)
    periods_to_compact = [
        period for period, (_, is_compacted) in stats_before.items() if not is_compacted
    ]
    stats_after = stats_before
    if periods_to_compact:
        backup = ScratchFolder(
            table.spark, table.location(), _COPY_PREFIX, outlives_failure=True
        )
        df = table.read_periods(periods_to_compact)
        df.sortWithinPartitions(table.partitioned_layout().period()).write.parquet(
            f"{backup.root}/rows"
        )
        table.repack_periods(
            table.spark.read.schema(df.schema).parquet(f"{backup.root}/rows"),
            rows_per_file,
        )
        backup.discard()
        stats_after = _get_partition_file_stats(table, rows_per_file)
    file_counts = [
        (period, n_files, stats_after[period][0])
        for period, (n_files, _) in stats_before.items()
    ]
    return create_local_df(
        table.spark, file_counts, "period date, files_before bigint, files_after bigint"
    )


def _get_partition_file_stats(
    table: Table, rows_per_file: int
) -> dict[Period, tuple[int, bool]]:
    """Return each partition's file count and whether it is already compacted. Reads only file footers."""
    is_compacted_expr = (F.count("*") == F.ceil(F.sum("n_rows") / rows_per_file)) & (
        F.max("n_rows") <= rows_per_file
    )
    stats_df = table.file_sizes().groupBy("period").agg(F.count("*"), is_compacted_expr)
    return {
        period: (n_files, is_compacted)
        for period, n_files, is_compacted in stats_df.collect()
    }


def _recover_interrupted_compaction(table: Table) -> None:
    storage = Storage(table.spark, table.location())
    for backup_path in storage.glob(f"{table.location()}/{_COPY_PREFIX}_*/rows"):
        if storage.exists(f"{backup_path}/_SUCCESS") and not storage.exists(
            f"{backup_path}/_restored"
        ):
            table.sync_partitions()
            backup_df = table.spark.read.schema(table.read().schema).parquet(
                backup_path
            )
            table.append(backup_df.exceptAll(table.read_alongside(backup_df)))
            storage.make_folder(f"{backup_path}/_restored")
            log.warning(
                "a stopped compaction has been made good; its copy at %s is no longer needed",
                backup_path,
            )
