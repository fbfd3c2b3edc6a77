"""Predefined ``(spark, data_dir) -> DataFrame`` queries over the ``documents``, ``pages`` and ``embeddings`` tables.

Each query applies one operator to a full table with the project's default parameters. Large outputs are reported as
digests so that runs can be compared. Where a DuckDB equivalent exists, it follows the query as a ``*_SQL`` constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.bpe import bpe_decode, bpe_encode
from tripyard.llm.fingerprints import IMatch
from tripyard.llm.fragments import resolve_tokenizer_path
from tripyard.llm.jaccard import JaccardJoin
from tripyard.llm.languages import fit_language_model, identify_languages
from tripyard.llm.packing import split_into_pieces, pack_pieces
from tripyard.llm.substrings import remove_duplicate_spans
from tripyard.llm.token_counts import length_histogram
from tripyard.llm.token_shards import read_token_shards, write_token_shards
from tripyard.llm.tokens import token_count, tokenize
from tripyard.llm.top_k import quantize, top_k
from tripyard.llm.url_filters import ALLOW, BLOCK, judge_urls
from tripyard.session import create_local_df
from tripyard.sources.tables import load_table
from tripyard.workspace import Workspace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
PACKING_EOS_ID = 2
SHARD_EOS_ID = 1

URL_RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    return bpe_decode(
        bpe_encode(load_table(spark, data_dir, "documents"), path), path
    ).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules_df = create_local_df(spark, URL_RULES, "rule string, verdict string")
    return judge_urls(load_table(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
    WITH located AS (
        SELECT page_id, {_ASCII_LOWER_SQL.format(text="regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules AS (
        SELECT *, split_part(rule, '/', 1) AS rule_host FROM (VALUES {str(URL_RULES)[1:-1]}) AS given(rule, verdict)
    )
    SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule,
           coalesce(arg_max(verdict, length(rule)), 'allow') AS verdict
    FROM located LEFT JOIN rules
      ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule[length(rule_host) + 1:])
    GROUP BY page_id, host, path
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few 1,024-token sequences as the planner can find and return each piece's position."""
    return packing_layout(load_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs``, replacing each piece's token ids with a checksum to avoid shuffling them."""
    pieces_df = split_into_pieces(
        tokenize(docs, resolve_tokenizer_path(BYTE_TOKENIZER), PACKING_EOS_ID),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, with totals, the quantile and the tokens left by truncating to that length."""
    return length_histogram(
        tokenize(
            load_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(BYTE_TOKENIZER),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 20% split is ``held_out`` from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = load_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduped_df = remove_duplicate_spans(load_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
    WITH split AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM split),
    windows AS (
        SELECT *, CASE WHEN place + 13 <= n THEN string_agg(word, ' ') OVER ahead END AS spelt FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ), judged AS (SELECT *, spelt IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY spelt) AS seen FROM windows),
    covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the full corpus."""
    docs = load_table(spark, data_dir, "documents")
    return docs.select("doc_id", IMatch(docs).fingerprint("text").alias("fingerprint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors_df = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k(vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, 5)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.75."""
    return (
        JaccardJoin(load_table(spark, data_dir, "documents"))
        .components()
        .drop("class_id")
    )


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, {_WORDS_SQL.format(text=_ASCII_LOWER_SQL.format(text="text"))} AS words FROM documents
    ), sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[n + 1:n + 5], ' ') FOR n IN range(greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles FROM split
    ), postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS here, b.doc_id AS there FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ), reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, there FROM reach JOIN links ON other = here
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to compressed shards, read them back and return each document's offset, length and checksum."""
    path = Workspace(spark).path("tokens")
    docs = load_table(spark, data_dir, "documents")
    write_token_shards(
        tokenize(docs, resolve_tokenizer_path(WORD_TOKENIZER), SHARD_EOS_ID), path
    )
    loaded_df = read_token_shards(spark, path)
    return loaded_df.select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
