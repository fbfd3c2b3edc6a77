"""A bucketed shuffle that groups small records by key when there is about one record per word in the corpus.

Shuffling them as individual rows would be dominated by per-row overhead. Instead, each task packs its records for a
bucket into one compressed block, and Spark shuffles and groups the blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import (
    mix64,
    lookup_sorted,
    release_unused_memory,
    find_run_starts,
    slice_batches,
)
from tripyard.llm.steps import CheckpointStore, get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]

FAN_OUT = 4096
"""Maximum number of blocks that a batch is split into. With more buckets than this, the shuffle takes multiple hops."""

_BUCKETS_PER_TASK = 32
_MAX_CROWDED_KEYS = 500_000
_ONE_DOCUMENT_IN = 100
_ALWAYS_SAMPLED_BYTES = 2_000_000
_RELAYED_BYTES = 16 * 1024 * 1024


def plan_buckets(
    texts: DataFrame,
    extract_keys: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
    keys_per_bucket: int,
) -> tuple[int, Callable[[np.ndarray], np.ndarray]]:
    """Return the bucket count for the corpus and a predicate for hot keys, which are too frequent to share a bucket.

    ``extract_keys`` returns the 64-bit keys of a list of texts and each key's text index. Both results are estimated
    from a 1% document sample. They only affect which task handles a record, so estimation errors never drop records.
    """

    def count_keys(batches: Batches) -> Batches:
        for docs in slice_batches(batches):
            keys, text_indices = extract_keys(docs["text"].to_pylist())
            unique_keys, inverse = np.unique(keys.view(np.int64), return_inverse=True)
            counts = np.bincount(
                inverse, docs["weight"].to_numpy()[text_indices]
            ).astype(np.int64)
            yield pa.record_batch({"key": unique_keys, "n": counts})
            # Emit the total count under the null key.
            yield pa.record_batch({"key": pa.nulls(1, pa.int64()), "n": [counts.sum()]})

    weight = F.least(
        F.lit(_ONE_DOCUMENT_IN), F.ceil(_ALWAYS_SAMPLED_BYTES / (F.length("text") + 1))
    )
    sample = texts.withColumn("weight", weight).filter(
        F.pmod(F.xxhash64("doc_id"), "weight") == 0
    )
    key_counts = (
        sample.mapInArrow(count_keys, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    frequent_keys_df = CheckpointStore(texts.sparkSession).keep(
        key_counts.filter(F.col("n") >= 8 * _ONE_DOCUMENT_IN)
    )
    total_keys = sum(
        row.n for row in frequent_keys_df.filter(F.isnull("key")).collect()
    )

    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * max(
        1, math.ceil(total_keys / keys_per_bucket / n_partitions)
    )
    # At most 8 * n_buckets keys can exceed this threshold.
    hot_keys_df = frequent_keys_df.dropna().filter(
        F.col("n") > total_keys / n_buckets / 8
    )
    keys = (
        hot_keys_df.orderBy(F.desc("n"))
        .limit(_MAX_CROWDED_KEYS)
        .toArrow()["key"]
        .to_numpy()
    )
    hot_keys_broadcast = texts.sparkSession.sparkContext.broadcast(
        np.sort(keys.view(np.uint64))
    )
    return (
        n_buckets,
        lambda query_keys: lookup_sorted(hot_keys_broadcast.value, query_keys) >= 0,
    )


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash 64-bit keys uniformly into ``n_buckets`` buckets."""
    return (mix64(keys.view(np.uint64)) % np.uint64(n_buckets)).astype(np.int32)


def shuffle_by_bucket(
    df: DataFrame,
    map_fn: BatchTransform,
    n_buckets: int,
    reduce_fn: BatchTransform,
    schema: str,
) -> DataFrame:
    """Map rows to records with a ``bucket`` column, shuffle them by bucket and reduce each bucket to ``schema``.

    ``map_fn`` produces the records. ``reduce_fn`` receives them as a stream, so it can aggregate incrementally.
    """
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession), n_buckets // _BUCKETS_PER_TASK
    )
    n_hops = next(n_hops for n_hops in count(1) if FAN_OUT**n_hops >= n_buckets)
    strides = [
        math.ceil(n_buckets ** (1 / n_hops)) ** hop for hop in reversed(range(n_hops))
    ]

    def shuffle_blocks(
        blocks: DataFrame, stride: int, transform: BatchTransform, output_schema: str
    ) -> DataFrame:
        def unpack(
            _: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from transform(
                part
                for b in batches
                for block in b["parcel"]
                for part in pa.ipc.open_stream(block.as_buffer())
            )
            release_unused_memory()

        # Route a multi-bucket block to one of its buckets by source partition id, which is stable across task retries.
        target_bucket = F.col("first_bucket") + F.spark_partition_id() % stride
        routed_df = blocks.select(
            target_bucket.alias("stop"), "parcel"
        ).repartitionById(n_partitions, "stop")
        return routed_df.groupBy("stop").applyInArrow(unpack, output_schema)

    def make_repacker(stride: int) -> BatchTransform:
        return lambda records: _pack_shuffle_blocks(
            coalesce_batches(records, _RELAYED_BYTES), stride
        )

    block_schema = "first_bucket int, parcel binary"
    blocks = df.mapInArrow(
        lambda batches: _pack_shuffle_blocks(map_fn(batches), strides[0]), block_schema
    )
    for stride, next_stride in pairwise(strides):
        blocks = shuffle_blocks(
            blocks, stride, make_repacker(next_stride), block_schema
        )
    return shuffle_blocks(blocks, 1, reduce_fn, schema)


def coalesce_batches(batches: Iterable[pa.RecordBatch], batch_bytes: int) -> Batches:
    """Concatenate small batches into batches of about ``batch_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= batch_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _pack_shuffle_blocks(batches: Batches, stride: int) -> Batches:
    """Serialize each batch into one compressed block per ``stride`` consecutive buckets."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for records in filter(len, batches):
        first_bucket = records["bucket"].to_numpy() // stride * stride
        order = (
            np.sort(first_bucket.astype(np.int64) << 32 | np.arange(len(records)))
            & 0xFFFFFFFF
        )
        records = records.take(order)
        first_bucket = first_bucket[order]
        starts, blocks = find_run_starts(first_bucket), []
        for start, stop in pairwise([*starts.tolist(), len(records)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
                writer.write_batch(records[start:stop])
            blocks.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({"first_bucket": first_bucket[starts], "parcel": blocks})
