"""Test that fragment-based encoding matches the tokenizers library and that decoding restores the text."""

from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    make_documents,
    reference_token_ids,
    library_tokenizer,
    make_documents_with_ids,
    pack_ids,
)
from tests.support import assert_rows, data_dir, get_physical_plan
from tripyard.llm import fragments
from tripyard.llm.bpe import ByteBpe, bpe_decode, bpe_encode
from tripyard.llm.fragments import encode_texts, resolve_tokenizer_path
from tripyard.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tripyard.llm.tokens import LibraryEncoder, id_array, tokenize
from tripyard.session import create_local_df

ENCODERS = [
    (ByteBpe, BYTE_TOKENIZER),
    (LibraryEncoder, BYTE_TOKENIZER),
    (LibraryEncoder, WORD_TOKENIZER),
]
BOUNDARY_FRAGMENTS = [
    *" \n\t\r'.,!-1asltrevmdA\u00a0\u2003\u0085\u0301é你🙂\x1c",
    "  ",
    "the",
    "<|endoftext|>",
    "'ll",
]


@cache
def encoder(kind, name):
    return kind(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("kind, name", ENCODERS)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BOUNDARY_FRAGMENTS), max_size=30).map("".join)
        | st.text(max_size=20),
        max_size=8,
    )
)
@example([text for text in EDGE_CASE_TEXTS[1:] if "<|" not in text])
@example(EDGE_CASE_TEXTS[1:])
def test_fragment_encoding_matches_library(kind, name, texts):
    actual = encode_texts(
        pa.array([text.encode() for text in texts], pa.binary()),
        encoder(kind, name),
        {},
    )
    assert actual.to_pylist() == [
        pack_ids(reference_token_ids(name, text)) for text in texts
    ]


def test_character_classification_matches_library():
    code_points = [
        code_point
        for code_point in range(0x80, 0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    (actual,) = encode_texts(
        pa.array([text.encode()]), encoder(*ENCODERS[0]), {}
    ).to_pylist()
    assert (
        sha256(actual).digest()
        == sha256(pack_ids(reference_token_ids(BYTE_TOKENIZER, text))).digest()
    )


def test_splits_only_at_byte_pairs_absent_from_all_tokens():
    is_boundary = encoder(*ENCODERS[0]).cuts
    assert is_boundary[ord("e"), ord(" ")] and is_boundary[ord("e"), ord(",")]
    assert not is_boundary[ord("t"), ord("h")] and not is_boundary[ord("t"), ord("|")]


def test_full_cache_retains_early_entries_and_encodes_correctly(monkeypatch):
    monkeypatch.setattr(fragments, "CACHED_FRAGMENTS", 6)
    fragment_cache = {}
    for text in ("the cat sat", "the dog ran off", "the hen lay", "the " + "ab" * 100):
        actual = encode_texts(
            pa.array([text.encode()]), encoder(*ENCODERS[0]), fragment_cache
        )
        assert actual.to_pylist() == [
            pack_ids(reference_token_ids(BYTE_TOKENIZER, text))
        ]
    assert (
        len(fragment_cache) <= 6
        and b"the" in fragment_cache
        and max(map(len, fragment_cache)) < 50
    )


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "word " * 900_000]),
        (4, "one"),
        (None, "no id"),
    ]
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    result_df = bpe_decode(
        bpe_encode(make_documents_with_ids(spark, rows), path), path
    ).select("doc_id", "ids", "decoded", "key")
    assert_rows(
        result_df,
        [
            (
                doc_id,
                pack_ids(reference_token_ids(BYTE_TOKENIZER, text)),
                text or "",
                "extra",
            )
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert bpe_decode(bpe_encode(make_documents(spark, []), path), path).collect() == []


def test_decoding_malformed_and_unknown_ids_matches_library(spark):
    id_lists = [
        reference_token_ids(BYTE_TOKENIZER, "你好🙂")[1:-1],
        [64, 70_000, 65, 50_256],
        [],
    ]
    encoded_df = create_local_df(
        spark, [*((pack_ids(ids),) for ids in id_lists), (None,)], "ids binary"
    )
    expected = [
        library_tokenizer(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in (*id_lists, [])
    ]
    assert_rows(
        bpe_decode(encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER)).select(
            "decoded"
        ),
        zip(expected),
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        encoder(ByteBpe, WORD_TOKENIZER)


def test_prefix_space_tokenizer_encodes_texts_without_splitting(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    result_df = tokenize(
        make_documents(spark, EDGE_CASE_TEXTS),
        str(tmp_path / "prefixing.json"),
        end_id=7,
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 7])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows(result_df.select("doc_id", id_array("ids")), expected)


def test_round_trip_digests_match_reference_on_shared_dataset(spark):
    sf_dir, expected = data_dir("sf0.01"), []
    for doc_id, text in query_duckdb(
        sf_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    ):
        ids = reference_token_ids(BYTE_TOKENIZER, text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_ids(ids)).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows(bpe_round_trip(spark, sf_dir), expected)
