"""Test that each stage's output propagates to the next, including when tasks fail and are retried."""

import random

from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    make_documents_with_ids,
    random_words,
)
from tests.support import assert_rows
from tripyard.llm.queries import BYTE_TOKENIZER
from tripyard.session import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def inject_task_failure(df):
    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def test_stage_outputs_are_correct_with_task_retries(spark, workspace):
    rng = random.Random(1)
    first_text, second_text, unique_text = (
        " ".join(random_words(rng, 700)) for _ in range(3)
    )
    texts = [
        first_text,
        None,
        "12 34",
        first_text,
        f"{first_text} more",
        second_text,
        f"{unique_text}\n{second_text[:600].rpartition(' ')[0]}",
    ]
    texts.append(" ".join(second_text.split()[100:160]))
    docs = create_local_df(
        spark,
        [
            (doc_id, text, "en", None, len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        SCHEMA,
    )
    outputs = [docs.coalesce(2)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            workspace.materialize(
                stage(spark, inject_task_failure(outputs[-1]), "unused")
            )
        )
    _, filtered_df, deduped_df, span_deduped_df, pieces_df = outputs

    assert (
        filtered_df.dtypes == deduped_df.dtypes == span_deduped_df.dtypes == docs.dtypes
    )
    assert_rows(filtered_df.select("doc_id"), zip([0, 3, 4, 5, 6, 7]))
    assert_rows(deduped_df.select("doc_id"), zip([0, 5, 6, 7]))
    expected_texts = {0: first_text, 5: second_text, 6: unique_text}
    assert_rows(
        span_deduped_df,
        [
            (doc_id, text, "en", None, len(text))
            for doc_id, text in expected_texts.items()
        ],
    )
    lengths = [
        (doc_id, len(reference_token_ids(BYTE_TOKENIZER, text)) + 1)
        for doc_id, text in expected_texts.items()
    ]
    assert_rows(pieces_df.groupBy("doc_id").sum("length"), lengths)


def test_all_stages_handle_edge_case_rows(spark, workspace):
    long_text = " ".join(random_words(random.Random(2), 60_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (4, "one"),
        (None, "no id"),
        (None, None),
    ]
    null_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    docs = make_documents_with_ids(spark, rows).withColumns(
        {"lang": F.when(F.col("doc_id") > 5, "en"), **null_columns}
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = workspace.materialize(
            stage(
                spark,
                docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0))),
                "unused",
            )
        )

    texts_with_letters = {
        doc_id: text for doc_id, text in rows if any(map(str.isalpha, text or ""))
    }
    lengths = [
        (doc_id, len(reference_token_ids(BYTE_TOKENIZER, text)) + 1)
        for doc_id, text in texts_with_letters.items()
    ]
    assert_rows(docs.groupBy("doc_id").sum("length"), lengths)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
