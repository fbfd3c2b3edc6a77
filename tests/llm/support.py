"""Small corpora and helpers for the corpus tests. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import struct
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import assert_rows
from tripyard.llm.fragments import resolve_tokenizer_path
from tripyard.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's we'll they're I'M 'S ''s !'s 'r 'l 'lld",
    "a  b   c \n d\n\ne \n\n f\t\tg \r\n h  ",
    "x\u00a0 y \u00a0\u00a0  z\u2003 w\u3000\u3000v\u0085 u\x1c t\x1f  s\u200b r",
    "<|endoftext|>",
    "a<|endoftext|> b <|endoftext|><|startoftext|>\n<|endoftext| <|ENDOFTEXT|>.",
    "Ünï Straße ÉTÉ e\u0301te\u0301 İstanbul W\u030a J\u030c ΟΔΟΣ, ΟΔΟΣ.",
    "你好，世界。 こんにちは 👩‍👩‍👧 🙂, مرحبا",
    "12345 3.14, 1,000 ½ ²",
    "... ,,, end.,. \x00 nul \uffff",
    "=" * 700,
    "ab" * 3000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "ids",
    "row",
    "key",
    "bucket",
    "part",
    "count",
    "length",
    "token",
    "n_rows",
    "score",
    "start",
)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    docs = create_local_df(spark, rows, "doc_id long, text string").coalesce(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``n_words`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load an unmodified tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token ids that the ``tokenizers`` library produces for the full text."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def query_duckdb(sf_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the corpus tables in ``sf_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()


def assert_matches_duckdb(df: DataFrame, sql: str, sf_dir: str) -> None:
    """Assert that ``df`` has the same rows as DuckDB returns for ``sql``."""
    assert_rows(df, query_duckdb(sf_dir, sql))
