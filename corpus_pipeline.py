"""Turn raw documents into packed training sequences in four stages, checkpointing the output of each stage.

Columns not in ``COLUMNS`` are dropped, and empty input produces empty output. The first stage filters out null and
empty texts, and the second removes duplicate rows. Documents with a null id are excluded from deduplication but are
still packed. Nulls in other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.jaccard import drop_near_duplicates
from tripyard.llm.languages import fit_language_model, filter_by_language_score
from tripyard.llm.queries import packing_layout
from tripyard.llm.steps import CheckpointStore
from tripyard.llm.substrings import remove_duplicate_spans
from tripyard.sources.tables import load_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_LANGUAGE_SCORE = 0.4
"""Set below 0.5 so that clean bilingual documents are retained."""


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score too low for every language in the corpus."""
    return filter_by_language_score(
        docs.select(*COLUMNS), fit_language_model(docs), MIN_LANGUAGE_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, and drop documents that become empty as a result."""
    deduped_df = remove_duplicate_spans(docs.select(*COLUMNS))
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a sequence and an offset within that sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    checkpoints = CheckpointStore(spark)
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoints.keep(stage(spark, docs, sf_dir))
    return docs
