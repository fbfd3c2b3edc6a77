"""Four streaming sinks for warehouse tables, each with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripyard.functions.casts import to_ddl
from tripyard.functions.hashes import row_hash
from tripyard.operators.conform import conform, widest_schema
from tripyard.session import core_count, create_local_df, scoped_settings
from tripyard.sources.storage import Storage
from tripyard.sources.warehouse import ROW_HASH, Layout, Table

# A stream's state partition count is fixed on its first run, which may start before most executors have registered.
_LOW_CORE_THRESHOLD = 16


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes the available data and then stops. Restarting
    with the same ``checkpoint`` resumes it.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Create a stream writer for ``rows`` with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return rows.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If an error interrupts the wait, stop them all."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append_rows(rows: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Append every row. The file sink's metadata log ensures that readers see only committed batches."""
    table.create_database()
    return run.writer(rows).toTable(table.name, format="parquet")


def append_deduplicated(
    rows: DataFrame, table: Table, layout: Layout, run: StreamRun
) -> StreamingQuery:
    """Append only new rows, deduplicating against the table's full history.

    The table itself serves as state: ``dropDuplicates`` would keep a second copy of all history in the state store,
    and a watermark would drop late trips. Replaying a batch is idempotent, since only missing rows are appended.
    """
    _ensure_table(table, rows, layout)
    if table.columns() != dict(rows.dtypes):
        table.append_widening(
            create_local_df(table.spark, [], to_ddl(dict(rows.dtypes)))
        )
    return (
        run.writer(rows)
        .foreachBatch(lambda batch_df, _: append_deduplicated_batch(batch_df, table))
        .start()
    )


def upsert_aggregates(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    table: Table,
    layout: Layout,
    run: StreamRun,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the groups that each batch updates.

    There is no watermark, so late data is never dropped. This suits time and location keys, whose cardinality does
    not grow with the row count. For the same reason, one state partition per core is enough.
    """
    spark = aggregates_df.sparkSession
    _ensure_table(table, aggregates_df, layout)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert(updates_df, keys, table, f"{run.checkpoint}/pending", batch_id)

    state_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(core_count(spark), _LOW_CORE_THRESHOLD),
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": state_partitions}):
        return (
            run.writer(aggregates_df)
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )


def accumulate_batch_sums(
    rows: DataFrame,
    split_batch: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    keys: Sequence[str],
    tables: tuple[Table, Table],
    layout: Layout,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain running sums without a state store.

    ``split_batch`` returns a batch's sums by ``keys`` and its rows to quarantine. The sums are saved by partition under
    the checkpoint directory, and the affected partitions are re-aggregated into the first of ``tables``. Quarantined
    rows go to the second. Partitions with no new rows are not recomputed. Every write overwrites the same batch's
    previous output, so replays are idempotent.
    """
    table, quarantine_table = tables
    subtotals_dir = f"{run.checkpoint}/subtotals"
    empty_sums_df, empty_quarantine_df = split_batch(
        create_local_df(table.spark, [], to_ddl(dict(rows.dtypes)))
    )
    _ensure_table(table, empty_sums_df, layout)
    quarantine_table.replace_batch(empty_quarantine_df, "none")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sums_df, quarantine_df = split_batch(batch_df)
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        quarantine_table.replace_batch(quarantine_df, f"{query_id}-{batch_id}")
        with _cached(
            sums_df.withColumns(
                {layout.column: layout.period(), "batch": F.lit(batch_id)}
            )
        ) as subtotals_df:
            writer = subtotals_df.hint("rebalance", layout.column).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(subtotals_dir, "overwrite", [layout.column, "batch"])
            partition_filter = layout.among(layout.periods_in(subtotals_df))
        affected_df = (
            table.spark.read.schema(subtotals_df.schema)
            .parquet(subtotals_dir)
            .filter(partition_filter)
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in sums_df.columns if name not in keys
        )
        table.replace_periods(affected_df.groupBy(*keys).agg(*sum_exprs))

    return run.writer(rows).foreachBatch(process_batch).start()


def append_deduplicated_batch(batch_df: DataFrame, table: Table) -> None:
    """Process one micro-batch of ``append_deduplicated``, reading only the row hashes of the affected partitions.

    A single count of the incoming rows both selects those partitions and sizes the write, so the new rows are used
    only once and need no caching. If cached, Spark would replan them and relist the table's files on every change.
    """
    schema = widest_schema([table.columns(), dict(batch_df.dtypes)])
    with _cached(conform(batch_df, schema).distinct()) as incoming_df:
        period_counts = table.partitioned_layout().periods_in(incoming_df)
        hashed_df = incoming_df.withColumn(ROW_HASH, row_hash(schema))
        new_df = hashed_df.join(
            table.hashes_alongside(incoming_df, period_counts), ROW_HASH, "anti"
        ).drop(ROW_HASH)
        table.append(new_df, distinct_sizes=period_counts)


def upsert(
    updates_df: DataFrame,
    keys: Sequence[str],
    table: Table,
    staging_dir: str,
    batch_id: int,
) -> None:
    """Process one micro-batch of ``upsert_aggregates``, rewriting only the partitions with updated groups.

    Partition overwrite is not atomic, so a crash partway through would lose the unchanged groups. The merged rows
    are therefore written to ``staging_dir`` first, which lets a replay of the batch complete the overwrite.
    """
    spark = table.spark
    batch_path = f"{staging_dir}/batch={batch_id}"
    storage = Storage(spark, staging_dir)

    def publish_staged_batch() -> None:
        if storage.exists(f"{staging_dir}/_SUCCESS") and storage.exists(batch_path):
            table.replace_periods(
                spark.read.schema(updates_df.schema).parquet(batch_path)
            )

    publish_staged_batch()
    with _cached(updates_df):
        existing_df = table.read_alongside(updates_df)
        if existing_df.isEmpty():
            table.replace_periods(updates_df)
            return
        merged_df = updates_df.unionByName(
            _null_safe_anti_join(existing_df, updates_df, keys)
        )
        merged_df.withColumn("batch", F.lit(batch_id)).write.parquet(
            staging_dir, "overwrite", partitionBy="batch"
        )
    publish_staged_batch()


def _ensure_table(table: Table, rows: DataFrame, layout: Layout) -> None:
    """Create an empty table or, if it exists, sync its partitions in case a crash left some out of the catalog."""
    if table.exists():
        table.sync_partitions()
    else:
        table.create(
            create_local_df(table.spark, [], to_ddl(dict(rows.dtypes))), layout
        )


def _null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose ``keys`` have no match in ``other_df``, using null-safe equality."""
    other_keys_df = other_df.select(
        *(F.col(key).alias(f"_other_{key}") for key in keys)
    )
    return rows.join(
        other_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys],
        "anti",
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
