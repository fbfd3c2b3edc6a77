"""Token id storage: a single stream in ``doc_id`` order, split into shards that are each Re-Pair compressed.

A store is a directory of two Parquet tables, so it works on any file system and only committed task output is visible.

- ``shards``: one row per shard with ``part``, ``shard``, ``doc_ids``, ``doc_lengths`` and the binary ``grammar``.
- ``index``: one row per shard with its ``start`` offset in the stream and ``n_tokens``. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.batches import build_binary_array, buffers, plan_slices
from tripyard.llm.grammar import compress, expand, from_bytes, to_bytes
from tripyard.llm.ordering import IdRangePartitioner, with_prefix_sums
from tripyard.llm.tokens import ID_BYTES

SHARD_TOKENS = 500_000

_SHARD_SCHEMA = "part int, shard int, n_tokens long, doc_ids array<long>, doc_lengths array<long>, grammar binary"
# Rows are large and already compressed. Small row groups bound reader memory and let readers skip shards.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


def write_token_shards(
    tokenized_df: DataFrame, path: str, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Write each document's packed ``ids`` in ``doc_id`` order to ``path``, which must not already contain a store.

    Each shard holds whole documents totalling about ``shard_tokens`` ids. Null ``ids`` are treated as empty, a null
    ``doc_id`` sorts first, and duplicates are kept, ordered by ``ids``. Other columns are dropped. Empty input produces
    an empty store.
    """
    partitioner = IdRangePartitioner(tokenized_df)
    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    docs_df = tokenized_df.select(
        partitioner.number_of("doc_id").alias("part"), F.col("doc_id").cast("long"), ids
    )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, docs in enumerate(
            _rebatch_by_size(batches, shard_tokens * ID_BYTES)
        ):
            yield _build_shard_row(docs, shard_id)

    sorted_df = docs_df.repartitionById(partitioner.count, "part").sortWithinPartitions(
        "doc_id", "ids"
    )
    sorted_df.mapInArrow(compress_partition, _SHARD_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(f"{path}/shards")
    sizes_df = _read_shards(tokenized_df.sparkSession, path).select(
        "part", "shard", "n_tokens"
    )
    with_prefix_sums(sizes_df, "part", ["shard"], {"start": "n_tokens"}).write.parquet(
        f"{path}/index"
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read every stored document's ``doc_id``, ``start`` offset in the stream and packed ``ids``."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, grammar in zip(*batch.columns):
                offsets = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
                ids = build_binary_array(
                    expand(from_bytes(grammar.as_py())), offsets * ID_BYTES
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "ids": ids,
                    }
                )

    indexed_df = _read_shards(spark, path).join(
        _read_index(spark, path), ["part", "shard"]
    )
    shards_df = indexed_df.select("start", "doc_ids", "doc_lengths", "grammar")
    return shards_df.mapInArrow(decode_documents, "doc_id long, start long, ids binary")


def read_token_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard.

    Only the partitions containing those shards are read, and only the grammar rules covering the range are expanded.
    """

    def decode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_start, grammar in zip(
                batch["start"].to_pylist(), batch["grammar"]
            ):
                ids = expand(
                    from_bytes(grammar.as_py()),
                    max(0, start - shard_start),
                    stop - shard_start,
                )
                yield pa.record_batch(
                    {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}
                )

    overlap_df = _read_index(spark, path).filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    part_filter = F.col("part").between(
        *overlap_df.agg(F.min("part"), F.max("part")).first()
    )
    shards_df = (
        _read_shards(spark, path)
        .filter(part_filter)
        .join(overlap_df, ["part", "shard"])
        .select("start", "grammar")
    )
    return shards_df.mapInArrow(decode_spans, "start long, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part int, shard int, n_tokens long, start long").parquet(
        f"{path}/index"
    )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches holding about ``shard_bytes`` bytes of ids."""
    remainder = []
    for batch in batches:
        docs = pa.concat_batches([*remainder, batch])
        chunks = [
            docs[row_slice] for row_slice in plan_slices(docs["ids"], shard_bytes)
        ]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def _build_shard_row(docs: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    data, _ = buffers(docs["ids"])
    lengths = pc.divide(pc.binary_length(docs["ids"]).cast(pa.int64()), ID_BYTES)
    return pa.record_batch(
        {
            "part": docs["part"][:1],
            "shard": pa.array([shard_id], pa.int32()),
            "n_tokens": [len(data) // ID_BYTES],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "doc_lengths": pa.ListArray.from_arrays([0, len(docs)], lengths),
            "grammar": [to_bytes(compress(data.view("<u4")))],
        }
    )
