"""Repartitioning strategies that balance rows across tasks and output files.

Partition assignment is deterministic across task retries, even where it depends on more than a row's values.
Otherwise, losing an executor would drop some rows and duplicate others.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.datasets import count_rows_by_dataset
from tripyard.functions.casts import quoted
from tripyard.functions.names import dataset_index
from tripyard.operators.lookup import Lookup
from tripyard.session import core_count

ROWS_PER_TASK = 25_000_000
"""Approximate row limit for a task that writes multiple files."""

LOT = 50_000
"""Minimum number of rows that justifies a separate task."""

CROWDED_SHARE = 1 / 64
"""A key with more than this fraction of all rows is a hot key, and is salted into buckets no larger than that."""

LARGE_GZIP_BYTES = 64 * 1024
TASKS_PER_GZIP_FILE = 32
"""Enough conversion and write tasks to keep up with the single task that decompresses and splits a file's lines."""

_FEW_CORES = 8


def repartition_gzip_files(scan: DataFrame) -> DataFrame:
    """Repartition each large gzip file across several tasks, so that only decompression runs in a single task.

    Other files are not shuffled, because the scan already splits or packs them evenly. Adjacent files of a dataset
    share target partitions, which avoids small output files. Supports streaming input.
    """
    is_large_gzip = F.col("_metadata.file_name").endswith(".gz") & (
        F.col("_metadata.file_size") > LARGE_GZIP_BYTES
    )
    n_tasks = max(core_count(scan.sparkSession), _FEW_CORES)
    first_task = F.pmod(
        F.xxhash64("dataset", F.floor(F.spark_partition_id() / TASKS_PER_GZIP_FILE)),
        F.lit(n_tasks),
    )
    task_id = (
        first_task + F.floor(F.rand(0) * min(n_tasks, TASKS_PER_GZIP_FILE))
    ) % n_tasks
    shuffled = (
        scan.filter(is_large_gzip)
        .withColumn("_task", task_id.cast("int"))
        .repartitionById(n_tasks, "_task")
    )
    return scan.filter(~is_large_gzip).unionByName(shuffled.drop("_task"))


def repartition_to_cores(scan: DataFrame, lot: int = LOT) -> DataFrame:
    """Repartition a file scan that has fewer partitions than cores, as happens with a few compact files.

    Rows are shuffled in chunks of ``lot``, so a small dataset stays together and a large one is distributed. A scan
    with enough partitions is returned unchanged: it is already parallel, and deliveries arrive grouped by month.
    Apply filters before this step, not after.
    """
    n_cores = core_count(scan.sparkSession)
    if scan.rdd.getNumPartitions() >= n_cores:
        return scan
    chunked = scan.withColumn("_lot", F.floor(F.monotonically_increasing_id() / lot))
    return chunked.repartition(n_cores, "dataset", "_lot").drop("_lot")


def rebalance_by_key(
    df: DataFrame,
    key: str,
    lot: int = LOT,
    distinct_sizes: Mapping[str | None, int] | None = None,
) -> DataFrame:
    """Co-locate rows by ``key`` for a partitioned write, salting hot keys to avoid skew.

    The rebalance hint coalesces small shuffle partitions and splits large ones. However, it works on byte size and
    similar rows compress well, so hot keys are first detected by counting over the key column alone, then salted.
    The counts, one per output partition directory, are collected to the driver.

    If all rows are distinct, pass ``distinct_sizes``, which maps each key (as a string) to an upper bound on its row
    count. This skips both the count and the sort before salting, because distinct rows already hash evenly.
    """
    sizes = distinct_sizes
    if sizes is None:
        # Collect keys as strings: PySpark cannot build a literal for year 1, a common sentinel for a missing date.
        sizes = dict(
            df.groupBy(key).count().select(F.col(key).cast("string"), "count").collect()
        )
    skew_threshold = max(sum(sizes.values()) * CROWDED_SHARE, lot)
    hot_keys = {
        value: math.ceil(size / skew_threshold)
        for value, size in sizes.items()
        if size > skew_threshold
    }
    if not hot_keys:
        return df.hint("rebalance", key)
    dtype = df.schema[key].dataType
    n_salts = F.coalesce(
        *(
            F.when(F.col(key).eqNullSafe(F.lit(value).cast(dtype)), n)
            for value, n in hot_keys.items()
        )
    )
    if distinct_sizes is None:
        sorted_df = df.withColumn(
            "_order", F.when(n_salts.isNotNull(), _row_hash(df))
        ).sortWithinPartitions("_order")
        salted = sorted_df.withColumn("_salt", _round_robin_index() % n_salts).drop(
            "_order"
        )
    else:
        salted = df.withColumn("_salt", F.pmod(_row_hash(df), n_salts))
    return salted.hint("rebalance", key, "_salt").drop("_salt")


def file_count(n_rows: int, files: int, rows_per_file: int | None = None) -> int:
    """Return the output file count: ``files``, increased as needed to meet the optional ``rows_per_file`` target."""
    if files < 1:
        raise ValueError(f"need at least one file, got {files}")
    return max(files, math.ceil(n_rows / rows_per_file)) if rows_per_file else files


def repartition_round_robin(
    trips: DataFrame,
    files: int,
    rows_per_file: int | None = None,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Repartition trips so that a write partitioned by dataset produces ``file_count`` evenly sized files per month.

    All months share one shuffle. Each is distributed round-robin over its own range of tasks, so duplicate rows also
    spread evenly, and parallelism is not capped at ``files`` tasks as it would be by a plain ``repartition``.
    The trips are counted with ``count_rows_by_dataset`` unless the caller provides ``sizes`` from a cheaper source.
    """
    sizes = count_rows_by_dataset(trips) if sizes is None else sizes
    if not sizes:
        return trips
    file_counts = [
        file_count(n_rows, files, rows_per_file) for n_rows in sizes.values()
    ]
    n_tasks = max(
        *file_counts,
        file_count(sum(sizes.values()), core_count(trips.sparkSession), ROWS_PER_TASK),
    )

    # Pack the month index and row hash into a single sort key, which resolves nearly all comparisons by itself.
    df = trips.withColumns(
        {"_month": dataset_index(sizes).cast("bigint"), "_order": _row_hash(trips)}
    )
    df = df.sortWithinPartitions(
        F.shiftleft("_month", 44) + F.shiftrightunsigned("_order", 20), "_order"
    )
    task_id = (
        _lookup_by_month(itertools.accumulate(file_counts, initial=0))
        + _round_robin_index() % _lookup_by_month(file_counts)
    ) % n_tasks
    return (
        df.withColumn("_task", task_id.cast("int"))
        .repartitionById(n_tasks, "_task")
        .drop("_month", "_order", "_task")
    )


def repartition_by_row_count(
    scan: DataFrame, key: str, rows_per_file: int
) -> DataFrame:
    """Repartition a Parquet scan into chunks of ``rows_per_file`` rows, plus a remainder, for each key.

    Each input file must be sorted by ``key``. Row numbers within a key are derived from the file row index, which
    avoids sending all rows of a key through one task.
    """
    indexed = scan.withColumns(
        {
            "_run": F.struct(key, "_metadata.file_path"),
            "_place": F.col("_metadata.row_index"),
        }
    )
    run_stats = indexed.groupBy("_run").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    offset = F.sum("size").over(
        Window.partitionBy(f"_run.{key}").orderBy("_run")
    ) - F.col("size")
    with_offsets = Lookup.measured(
        run_stats.select("_run", offset - F.col("first"))
    ).attach(indexed, "_run", "_shift")
    chunk_id = F.floor((F.col("_place") + F.col("_shift")) / rows_per_file)
    return with_offsets.repartition(key, chunk_id).select(*map(quoted, scan.columns))


def repeat_rows(df: DataFrame, count_col: str, lot: int = LOT) -> DataFrame:
    """Repeat each row by the count in ``count_col``, which must be at least 1, and drop that column.

    Counts above ``lot`` are first split into chunks and distributed across tasks. Other rows are not shuffled.
    """
    total = F.col(count_col)
    chunks = (
        df.filter(total > lot)
        .withColumn("_done", F.explode(F.sequence(F.lit(0), total - 1, F.lit(lot))))
        .withColumn(count_col, F.least(total - F.col("_done"), F.lit(lot)))
        .drop("_done")
        .repartition(core_count(df.sparkSession))
    )
    bounded = df.filter(total <= lot).unionByName(chunks)
    return bounded.withColumn(count_col, F.explode(F.sequence(F.lit(1), total))).drop(
        count_col
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a null-aware hash of all columns. Sorting by it makes a partition's row order deterministic."""
    columns = [quoted(column) for column in df.columns]
    return F.expr(
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )


def _round_robin_index() -> Column:
    """Return the row's index within its partition, offset by the partition ID so that remainders spread evenly."""
    return F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()


def _lookup_by_month(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[_month]")
