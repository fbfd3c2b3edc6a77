"""URL filtering with allow and block pattern rules, using only built-in Spark functions.

A token is a run of letters and digits. Each rule is indexed under the rarest token that every matching URL must
contain. A URL is joined to candidate rules on its tokens, and only those rules' regular expressions are evaluated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.steps import CheckpointStore
from tripyard.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip tokens next to a wildcard or at the end of a rule, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL as the join key for rules that have no complete token.
_CATCH_ALL_TOKEN = ""


def judge_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to a DataFrame with a ``url`` column.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows it up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules_df`` has the columns ``rule`` and ``verdict``. The rule ``example.com/en/`` matches that host and its
    subdomains if the path starts with ``/en/``. A ``*`` matches any characters within the host or within the path, and
    a rule without a host matches all hosts. The longest matching rule wins; ties go to blocking rules, then to the
    lexicographically last. Rules containing a null are ignored. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    All rows are returned, including duplicates. Each distinct host and path pair is evaluated once.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = pages_df.drop("rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    checkpoints = CheckpointStore(pages_df.sparkSession)
    urls_df = checkpoints.keep(parsed_df.select("host", "path").distinct())

    rule_index = Lookup.measured(checkpoints.keep(index_rules(rules_df, urls_df)))
    candidates_df = rule_index.attach(
        _explode_tokens(urls_df), "token", "entry", "inner"
    ).select("host", "path", "entry.*")
    matches_df = candidates_df.filter(
        F.regexp_like(F.concat("host", "path"), F.col("pattern"))
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches_df = matches_df.groupBy("host", "path").agg(
        F.max(precedence).alias("best")
    )

    # Checkpoint first, so that both sides of the join are plain shuffles and Spark can split skewed partitions.
    verdicts_df = checkpoints.keep(
        best_matches_df.select("host", "path", "best.rule", "best.verdict")
    )
    # Force a sort-merge join: verdicts grow with the input and compress 30x, so file size could trigger a broadcast.
    joined_df = parsed_df.join(verdicts_df.hint("merge"), ["host", "path"], "left")
    return joined_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def index_rules(rules_df: DataFrame, urls_df: DataFrame) -> DataFrame:
    """Build an inverted index with one ``entry`` per distinct rule, keyed by its rarest ``token`` in ``urls_df``."""
    rule_host = _ascii_lower(F.substring_index("rule", "/", 1))
    rule_path = F.substr("rule", F.length(rule_host) + 1)
    host_pattern = F.concat(
        F.lit(r"(?:[^/]*\.)?"),
        _wildcard_to_regex(rule_host, "[^/]*"),
        F.lit("(?![^/])"),
    )
    pattern = F.concat(
        F.lit("(?s)^"),
        F.when(rule_host == "", "[^/]*").otherwise(host_pattern),
        _wildcard_to_regex(rule_path),
    )
    whole_tokens = F.regexp_extract_all(
        F.concat(rule_host, rule_path), F.lit(_WHOLE_TOKEN_PATTERN), 0
    )
    rule_tokens_df = (
        rules_df.select("rule", "verdict")
        .dropna()
        .select(
            F.struct("*", pattern.alias("pattern")).alias("entry"),
            F.explode_outer(whole_tokens).alias("token"),
        )
        .fillna({"token": _CATCH_ALL_TOKEN})
    )
    token_lookup = Lookup.measured(rule_tokens_df.groupBy("token").count())
    matched_tokens_df = token_lookup.attach(
        _explode_tokens(urls_df), "token", "n_rules", "inner"
    )
    counts_df = matched_tokens_df.groupBy("token").agg(F.count("*").alias("n_urls"))
    sort_key = F.struct(F.coalesce("n_urls", F.lit(0)), -F.length("token"), "token")
    index_df = (
        rule_tokens_df.join(counts_df, "token", "left")
        .groupBy("entry")
        .agg(F.min_by("token", sort_key).alias("token"))
    )
    return index_df.select("token", "entry")


def _explode_tokens(urls_df: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(F.concat("host", "path"), F.lit(_TOKEN_PATTERN), 0)
    return urls_df.withColumn(
        "token", F.explode(F.array_union(tokens, F.array(F.lit(_CATCH_ALL_TOKEN))))
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str = ".*") -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard_regex)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
