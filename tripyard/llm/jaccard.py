"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

When shingles are sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Joining on
prefix shingles generates candidate pairs, which are pruned by length and positional filters. Each remaining pair goes
through the suffix filter and is verified once.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.batches import to_utf8
from tripyard.llm.buckets import Batches
from tripyard.llm.components import connected_components
from tripyard.llm.shingles import summarize_shingle_sets, shared_shingles
from tripyard.llm.steps import CheckpointStore, aggregate_by_key, get_shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.75

_LARGE_CLASS_ROWS = 8
_MAX_LARGE_CLASSES = 50_000
_SHINGLES_PER_BLOCK = 4_000_000
_POSTINGS_PER_TILE = 256
_OPEN_PAIRS_PER_POSTING = 200
_SUFFIX_PARTS = 16


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased; a shorter text is one shingle. Rows
    with null text, no words or a null id never match. Rows with the same id are treated as duplicates of one document.
    Columns other than ``doc_id`` and ``text`` are ignored.

    Documents with identical sets form an equivalence class. Only its smallest id, the ``class_id``, is joined.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._steps = CheckpointStore(docs.sparkSession)
        texts = docs.select(F.col("doc_id").cast("long"), to_utf8("text").alias("text"))
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        summaries = self._steps.keep(summarize_shingle_sets(texts, shingle_words))
        by_digest = summaries.filter(is_eligible).groupBy("digest", "n_shingles")
        classes = self._steps.keep(
            by_digest.agg(
                F.min("doc_id").alias("class_id"), F.count("*").alias("n_rows")
            )
        )
        self._members = summaries.join(
            classes, ["digest", "n_shingles"], "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.when(is_eligible, F.col("class_id"))
            .otherwise(F.col("doc_id"))
            .alias("class_id"),
        )

        texts_with_id = texts.filter(F.col("doc_id").isNotNull())
        shared = shared_shingles(
            texts_with_id, shingle_words, _find_heavy_classes(classes)
        ).toDF("id", "shingle")
        shared_sets = (
            shared.repartition("id")
            .groupBy("id")
            .agg(F.sort_array(F.collect_set("shingle")).alias("shared"))
        )
        sizes = classes.groupBy(F.col("class_id").alias("id")).agg(
            F.max("n_shingles").alias("size")
        )
        self._sets = self._steps.keep(
            sizes.join(shared_sets, "id").filter(
                self._reaches(F.size("shared"), F.col("size"))
            )
        )

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for every input row."""
        return self._members

    def links(self) -> DataFrame:
        """Return every pair of similar classes as ``left``, ``right`` and ``similarity``, with ``left < right``.

        A cluster of n distinct, mutually similar texts yields about n^2/2 pairs. ``components`` skips most of them.
        """
        return self._verified(
            self._pairs_across_labels(self._mixed_lists(self._postings()))
        )

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in each row's connected component.

        Pairs that are already connected cannot change the result. Documents sharing a prefix shingle are therefore
        first compared with two hubs, which connects a large cluster in linear time. New hubs are sampled while many
        pairs are unresolved and each round halves their number. All remaining cross-component pairs are then checked.
        """
        postings = self._postings()
        checked_pairs = self._steps.keep(
            self._pairs_with_hubs(postings, postings, draw=0)
        )
        roots = connected_components(
            self._verified(checked_pairs).select("left", "right"), self._steps
        )
        prev_n_pending = math.inf
        for draw in itertools.count(1):
            labelled = postings.join(roots.toDF("id", "root"), "id", "left")
            mixed = self._mixed_lists(
                labelled.withColumn("label", F.coalesce("root", "id")).drop("root")
            )
            n_postings, n_pending = mixed.agg(
                F.count("*"), F.sum(F.col("n_listed") * F.col("minor").cast("int"))
            ).first()
            if not n_pending:
                break
            is_last_round = (
                not _OPEN_PAIRS_PER_POSTING * n_postings
                < n_pending
                < prev_n_pending / 2
            )
            minority = mixed.filter("minor")
            pairs = (
                self._pairs_across_labels(mixed)
                if is_last_round
                else self._pairs_with_hubs(mixed, minority, draw)
            )
            new_pairs = self._steps.keep(
                pairs.join(checked_pairs, ["left", "right"], "left_anti")
            )
            new_edges = self._verified(new_pairs).select("left", "right")
            if not new_edges.isEmpty():
                roots = connected_components(roots.union(new_edges), self._steps)
            if is_last_round:
                break
            checked_pairs = checked_pairs.union(new_pairs)
            prev_n_pending = n_pending
        joined = self._members.join(roots.toDF("class_id", "root"), "class_id", "left")
        return joined.select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "class_id").alias("component_id"),
            "class_id",
        )

    def _reaches(self, part: Column, total: Column) -> Column:
        return (
            part.cast("long") * self._threshold.denominator
            >= total * self._threshold.numerator
        )

    def _postings(self) -> DataFrame:
        """Build the inverted index, with one row per prefix shingle of each set.

        ``previous`` is the preceding shingle, and ``rest`` counts the shingles from this one onward. Documents with the
        same ``label`` are known to be connected. Each document's label is initially its own id.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
        prefixes = self._sets.select(
            "id", "size", F.size("shared").alias("n_shared"), prefix.alias("prefix")
        )
        return prefixes.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        ).select(
            "shingle",
            "id",
            F.col("id").alias("label"),
            "size",
            (F.col("n_shared") - F.col("place")).alias("rest"),
            F.get("prefix", F.col("place") - 1).alias("previous"),
        )

    def _may_link(self) -> Column:
        """Build the length and positional filters for postings ``a`` and ``b`` at their first common shingle.

        If the preceding shingles also match, the pair is skipped here because an earlier shingle handles it.
        """
        max_overlap = F.least("a.rest", "b.rest")
        return (
            self._reaches(F.least("a.size", "b.size"), F.greatest("a.size", "b.size"))
            & self._reaches(
                max_overlap, F.col("a.size") + F.col("b.size") - max_overlap
            )
            & F.coalesce(F.col("a.previous") != F.col("b.previous"), F.lit(True))
        )

    def _pairs_with_hubs(
        self, postings: DataFrame, hub_candidates: DataFrame, draw: int
    ) -> DataFrame:
        """Pair postings with two hubs per shingle: the one with the lowest ratio of rarer shingles and a random one."""
        posting = F.struct("id", "label", "size", "rest", "previous")
        central_hub = F.max_by(
            posting, F.struct(F.col("rest") / F.col("size"), F.bitwise_not("id"))
        )
        random_hub = F.min_by(posting, F.xxhash64("id", F.lit(draw)))
        hubs = aggregate_by_key(
            hub_candidates, "shingle", F.array(central_hub, random_hub).alias("hubs")
        )
        pairs = (
            postings.select("shingle", posting.alias("b"))
            .join(hubs, "shingle")
            .withColumn("a", F.explode("hubs"))
        )
        return _deduplicate_pairs(
            pairs.filter((F.col("a.label") != F.col("b.label")) & self._may_link())
        )

    def _mixed_lists(self, postings: DataFrame) -> DataFrame:
        """Return postings of shingles with multiple labels, flagging all but the most common label as ``minor``."""
        shingle_stats = aggregate_by_key(
            postings.groupBy("shingle", "label").count(),
            "shingle",
            F.max_by("label", F.struct("count", "label")).alias("main_label"),
            F.sum("count").alias("n_listed"),
            F.count("*").alias("n_labels"),
        )
        mixed = postings.join(shingle_stats.filter(F.col("n_labels") > 1), "shingle")
        return self._steps.keep(
            mixed.withColumn("minor", F.col("label") != F.col("main_label"))
        )

    def _pairs_across_labels(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs that share a shingle and have different labels.

        Long posting lists are salted into tiles to limit skew, and ``minor`` postings are replicated to every tile.
        """
        n_tiles = F.ceil(F.col("n_listed") / _POSTINGS_PER_TILE)
        a = (
            postings.filter("minor")
            .withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
            .alias("a")
        )
        b = postings.withColumn("tile", F.pmod(F.xxhash64("id"), n_tiles)).alias("b")
        is_cross_label = ~F.col("b.minor") | (F.col("a.label") < F.col("b.label"))
        return _deduplicate_pairs(
            a.join(b, ["shingle", "tile"]).filter(is_cross_label & self._may_link())
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold.

        Build-side sets are hash-partitioned into blocks. Each probe-side set (``visitor``) is shuffled once to every
        block that contains one of its candidates (``hosts``).
        """
        total_shingles = self._sets.agg(F.sum("size")).first()[0] or 0
        n_blocks = max(
            get_shuffle_partitions(pairs.sparkSession),
            math.ceil(total_shingles / _SHINGLES_PER_BLOCK),
        )
        build_id = F.when(F.col("visitor") == F.col("left"), F.col("right")).otherwise(
            F.col("left")
        )
        probe_groups = pairs.groupBy(
            F.col("visitor").alias("id"),
            _assign_block(build_id, n_blocks).alias("block"),
        )
        probe_side = probe_groups.agg(F.collect_list(build_id).alias("hosts")).join(
            self._sets, "id"
        )
        build_side = self._sets.withColumn(
            "block", _assign_block(F.col("id"), n_blocks)
        )
        blocks = build_side.unionByName(
            probe_side, allowMissingColumns=True
        ).repartitionById(n_blocks, "block")
        threshold = self._threshold
        links = blocks.sortWithinPartitions(F.col("hosts").isNotNull()).mapInArrow(
            lambda batches: _verify_block(batches, threshold),
            "left long, right long, similarity double",
        )
        return self._steps.keep(links)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` component, preserving all columns.

    Rows with the same id are deduplicated to one. Rows with a null id or no words never match and are retained.
    """
    components = JaccardJoin(docs, shingle_words, threshold).components()
    per_id = components.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n_rows")
    )
    canonical_ids = CheckpointStore(docs.sparkSession).keep(
        per_id.filter(F.col("doc_id") == F.col("component_id"))
    )
    unique_ids = canonical_ids.filter(F.col("n_rows") == 1)
    duplicate_ids = canonical_ids.filter(F.col("n_rows") > 1)
    retained_docs = docs.filter(F.col("doc_id").isNull()).unionByName(
        docs.join(unique_ids, "doc_id", "left_semi")
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    return retained_docs.unionByName(
        docs.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    )


def _find_heavy_classes(classes: DataFrame) -> dict[bytes, int]:
    """Map digest to ``class_id`` for the largest classes, capped so that the map can be sent to every task.

    Duplicates in these classes skip emitting shingles. Duplicates in other classes emit them and are filtered out
    later, so the result is the same.
    """
    large = classes.filter(F.col("n_rows") >= _LARGE_CLASS_ROWS)
    largest = large.orderBy(
        F.desc(F.col("n_rows") * F.col("n_shingles")), "class_id"
    ).limit(_MAX_LARGE_CLASSES)
    return {bytes(row.digest): row.class_id for row in largest.collect()}


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs. Side ``a`` tends to have many candidates, so it becomes the probe side (``visitor``)."""
    pair_keys = F.least("a.id", "b.id").alias("left"), F.greatest("a.id", "b.id").alias(
        "right"
    )
    return pairs.groupBy(*pair_keys).agg(F.min("a.id").alias("visitor"))


def _assign_block(doc_id: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), n_blocks).cast("int")


def _verify_block(batches: Batches, threshold: Fraction) -> Batches:
    """Load the block's build-side sets, which must come first, then stream the probe side and yield similar pairs."""
    build_sets = {}
    for batch in batches:
        links = []
        columns = (
            batch["id"].to_pylist(),
            batch["size"].to_pylist(),
            batch["shared"],
            batch["hosts"].to_pylist(),
        )
        for doc_id, size, shingle_list, build_ids in zip(*columns):
            shingles = shingle_list.values.to_numpy()
            if build_ids is None:
                build_sets[doc_id] = size, shingles
                continue
            for build_id in build_ids:
                build_size, build_shingles = build_sets[build_id]
                total_size = size + build_size
                min_overlap = -(
                    -total_size
                    * threshold.numerator
                    // (threshold.numerator + threshold.denominator)
                )
                if _overlap_bound(shingles, build_shingles, min_overlap) < min_overlap:
                    continue
                nearest = shingles.take(
                    shingles.searchsorted(build_shingles), mode="clip"
                )
                overlap = np.count_nonzero(nearest == build_shingles)
                if overlap >= min_overlap:
                    links.append(
                        (
                            min(doc_id, build_id),
                            max(doc_id, build_id),
                            overlap / max(overlap, total_size - overlap),
                        )
                    )
        if links:
            yield pa.record_batch(
                dict(zip(("left", "right", "similarity"), zip(*links)))
            )


def _overlap_bound(shingles: np.ndarray, others: np.ndarray, min_overlap: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets.

    Both are split at pivots from the suffix of ``shingles``. Each pair of segments contributes its smaller length.
    """
    prefix_length = max(0, len(shingles) - min_overlap + 1)
    pivots = np.arange(prefix_length, len(shingles), min_overlap // _SUFFIX_PARTS + 1)
    bounds = np.array(
        [
            [0, *pivots, len(shingles)],
            [0, *others.searchsorted(shingles[pivots]), len(others)],
        ]
    )
    return (bounds[:, 1:] - bounds[:, :-1]).min(axis=0).sum()
