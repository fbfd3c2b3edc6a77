"""Test running a query by name from the command line."""

from tests.llm.support import assert_matches_duckdb
from tests.support import data_dir
from tripyard.llm.__main__ import main
from tripyard.llm.queries import URL_VERDICTS_SQL


def test_cli_writes_query_result(spark, tmp_path):
    sf_dir = data_dir("sf0.001")
    main(["url_verdicts", "--data-dir", sf_dir, "--output", f"{tmp_path}/verdicts"])
    assert_matches_duckdb(
        spark.read.parquet(f"{tmp_path}/verdicts"), URL_VERDICTS_SQL, sf_dir
    )
