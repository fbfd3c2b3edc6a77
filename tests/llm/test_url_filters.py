"""Tests for URL filter rules, including a comparison with brute-force matching of every rule against every URL."""

import random
import re
from fnmatch import fnmatchcase

from pyspark.sql import functions as F

from tests.llm.support import assert_matches_duckdb
from tests.support import assert_rows, data_dir, get_physical_plan
from tripyard.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from tripyard.llm.url_filters import index_rules, judge_urls
from tripyard.session import create_local_df

RULE_SCHEMA = "rule string, verdict string"


def apply_url_rules(spark, urls, rules, **options):
    pages_df = create_local_df(spark, zip(urls), "url string").withColumns(
        dict.fromkeys(("rule", "host", "token"), F.lit("x"))
    )
    return judge_urls(pages_df, create_local_df(spark, rules, RULE_SCHEMA), **options)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    # These URLs are synthetic test data.
    expected = [
        (
            "https://WWW.Example.com/en/a?x=/y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("http://x.org/a.net/es/", "x.org", "/a.net/es/", None, "allow"),
        ("a://net/fr/\n?b://com/", "net", "/fr/\n", "net/fr/", "block"),
        ("://É.NET?q", "É.net", "", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"x://{'a.' * 20_000}net/es/",
            f"{'a.' * 20_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
    ] * 2
    result = apply_url_rules(spark, [row[0] for row in expected], URL_RULES)
    assert_rows(result.select("url", "host", "path", "rule", "verdict"), expected)
    assert sorted(result.columns) == ["host", "path", "rule", "token", "url", "verdict"]
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result))


def test_wildcard_rules_match_brute_force_results(spark):
    rng = random.Random(1)

    def generate_address(labels, segments):
        host = ".".join(rng.choices(labels, k=rng.randint(1, 3)))
        return host + "".join(rng.choices(segments, k=rng.randint(0, 3)))

    urls = [
        generate_address(["a", "ab", "b", "c-d"], ["/a", "/ab", "/b+", "/(c)", "/"])
        for _ in range(400)
    ]
    patterns = {
        generate_address(
            ["a", "ab", "b", "c-d", "*", "a*", "*b"], ["/a", "/*b", "/b+", "/(c)", "/"]
        )
        for _ in range(150)
    }
    rules = [
        (pattern, rng.choice(["allow", "block"]))
        for pattern in [*sorted(patterns), "/ab/", "/ab/"]
        for _ in range(2)
    ]

    def find_best_match(url):
        host, path = re.match("([^/]*)(.*)", url).groups()
        matches = [(0, False, None, "review")]
        for rule, verdict in rules:
            rule_host, rule_path = re.match("([^/]*)(.*)", rule).groups()
            if fnmatchcase(f".{host}", f"*.{rule_host or '*'}") and fnmatchcase(
                path, f"{rule_path}*"
            ):
                matches.append((len(rule), verdict == "block", rule, verdict))
        return max(matches)[2:]

    result = apply_url_rules(
        spark,
        [f"x://{url}" for url in urls],
        [*rules, (None, "block"), ("a", None)],
        default="review",
    )
    assert_rows(
        result.select("url", "rule", "verdict"),
        [(f"x://{url}", *find_best_match(url)) for url in urls],
    )


def test_indexes_rule_by_least_frequent_complete_token(spark):
    addresses_df = create_local_df(
        spark,
        [("a.com", "/en/"), ("b.com", "/en/"), ("a.com", "/fr/")],
        "host string, path string",
    )
    rules_df = create_local_df(
        spark,
        [(rule, "block") for rule in ("a.com/fr/", "b.com/en/", "com/fr", "*x*")],
        RULE_SCHEMA,
    )
    expected = [("a.com/fr/", "fr"), ("b.com/en/", "b"), ("com/fr", "com"), ("*x*", "")]
    assert_rows(
        index_rules(rules_df, addresses_df).select("entry.rule", "token"), expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(spark, [], URL_RULES).collect() == []
    assert_rows(
        apply_url_rules(spark, ["x://com/"], []).select("rule", "verdict"),
        [(None, "allow")],
    )


def test_url_verdicts_match_duckdb_on_shared_data(spark):
    assert_matches_duckdb(
        url_verdicts(spark, data_dir("sf0.01")), URL_VERDICTS_SQL, data_dir("sf0.01")
    )
