"""Test bucket planning and shuffling records by bucket."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows
from tripyard.llm import buckets
from tripyard.llm.batches import WordBatch, hash_values
from tripyard.llm.buckets import plan_buckets, shuffle_by_bucket


def test_plan_scales_bucket_count_and_detects_hot_keys(spark):
    def extract_keys(texts):
        word_batch = WordBatch(texts)
        return hash_values(word_batch.words), word_batch.text

    docs = spark.range(90_000).selectExpr(
        "id AS doc_id", "binary(IF(id % 3 = 0, 'common', string(id))) AS text"
    )
    n_buckets, is_hot_key = plan_buckets(docs, extract_keys, keys_per_bucket=1000)
    assert 75 <= n_buckets <= 110
    assert is_hot_key(hash_values([b"common", b"1", b"2"])).tolist() == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("fan_out", [3, 4096])
def test_each_bucket_receives_its_records_exactly_once(spark, monkeypatch, fan_out):
    def assign_buckets(batches):
        for batch in batches:
            yield batch.append_column(
                "bucket", pa.array(batch["id"].to_numpy() % 20, pa.int32())
            )

    def aggregate_bucket(chunks):
        ids = np.concatenate([records["id"] for records in chunks])
        yield pa.record_batch({"least": [ids.min()], "total": [ids.sum()]})

    monkeypatch.setattr(buckets, "FAN_OUT", fan_out)
    sums_df = shuffle_by_bucket(
        spark.range(1000),
        assign_buckets,
        20,
        aggregate_bucket,
        "least long, total long",
    )
    assert_rows(
        sums_df, [(bucket, sum(range(bucket, 1000, 20))) for bucket in range(20)]
    )
