"""Best-fit packing of documents into training sequences, splitting only documents that exceed the capacity.

Pieces of equal length are interchangeable, so the packing plan is built from a length histogram computed in Spark.
Each piece is then assigned to a slot in the plan by its row number among pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.configurations import Configuration, plan_sequences
from tripyard.llm.steps import CheckpointStore, get_shuffle_partitions
from tripyard.llm.tokens import ID_BYTES, token_count
from tripyard.session import create_local_df

_MAX_PIECES_PER_SALT = 2_000_000


def split_into_pieces(encoded_df: DataFrame, capacity: int) -> DataFrame:
    """Split each document's packed ``ids`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Every piece after a document's first has exactly ``capacity`` ids. Null or empty ids produce no rows; null
    ``doc_id`` values and duplicate rows are split as usual. Other columns are dropped.
    """
    n_tokens = token_count("ids")
    piece = F.col("piece")
    first_length = (n_tokens - 1) % capacity + 1
    piece_indices = F.sequence(
        F.lit(0), ((n_tokens - first_length) / capacity).cast("int")
    )
    start = F.greatest(first_length + (piece - 1) * capacity, F.lit(0))
    length = F.when(piece == 0, first_length).otherwise(capacity)
    ids = F.substr(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    exploded_df = encoded_df.select(
        "doc_id", "ids", F.explode(F.when(n_tokens > 0, piece_indices)).alias("piece")
    )
    return exploded_df.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    Assignment is deterministic, and every row, including duplicates, gets a unique position. Empty input produces no
    sequences. Raises ``ValueError`` if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    spark = pieces_df.sparkSession
    checkpointed_df = CheckpointStore(spark).keep(
        pieces_df.drop("sequence_id", "offset")
    )
    keyed_df = checkpointed_df.select(
        F.col("length").cast("long"), F.struct("*").alias("row")
    )
    length_counts = _count_by_length(keyed_df, capacity)
    # Safe to broadcast: the size is bounded by the solver's step count and the capacity, not the number of pieces.
    slots_df = F.broadcast(
        create_local_df(
            spark, _build_slots(plan_sequences(length_counts)), _SLOT_SCHEMA
        )
    )
    slot_rank = F.col("number") - F.col("first_number")
    assigned_df = (
        _number_pieces_by_length(keyed_df, length_counts)
        .join(slots_df, "length")
        .filter((slot_rank >= 0) & (slot_rank < F.col("n_pieces")))
    )
    return assigned_df.select(
        "row.*",
        (F.col("first_sequence") + F.floor(slot_rank / F.col("copies"))).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot_rank % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _count_by_length(df: DataFrame, capacity: int) -> np.ndarray:
    counts = dict(
        df.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def _number_pieces_by_length(df: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Add a zero-based row number within each length. Frequent lengths are salted and numbered in parallel."""
    pieces_per_salt = min(
        _MAX_PIECES_PER_SALT,
        length_counts.sum() // (8 * get_shuffle_partitions(df.sparkSession)) + 1,
    )
    salt_counts = F.from_json(
        F.lit(str([math.ceil(count / pieces_per_salt) for count in length_counts])),
        "array<long>",
    )
    salted_df = df.withColumn(
        "lane",
        F.pmod(F.xxhash64("row"), F.get(salt_counts, F.col("length").cast("int"))),
    )
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", salt_offset.alias("lane_start"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("row")) - 1
    )
    numbered_df = salted_df.withColumn("number", local_index).join(
        offsets_df, ["length", "lane"]
    )
    return numbered_df.withColumn("number", F.col("lane_start") + F.col("number"))


_SLOT_SCHEMA = "length long, first_number long, n_pieces long, copies long, first_sequence long, first_offset long"


def _build_slots(plan: Counter[Configuration]) -> list[tuple[int, ...]]:
    """Build one ``_SLOT_SCHEMA`` row per configuration and length, giving the range of pieces assigned to it."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in configuration:
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    count * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += count * copies
            offset += length * copies
        sequence_id += count
    return slots
