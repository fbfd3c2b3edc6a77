"""Tests for scoped Spark settings and parallel job execution."""

import threading

import pytest

from tripyard.session import scoped_settings, run_in_parallel

CONF_KEY = "spark.sql.files.maxPartitionBytes"


def test_nested_scopes_restore_settings_after_error(spark):
    with scoped_settings(spark, {CONF_KEY: 1}):
        with pytest.raises(OSError), scoped_settings(spark, {CONF_KEY: 2}):
            assert spark.conf.get(CONF_KEY) == "2"
            raise OSError
        assert spark.conf.get(CONF_KEY) == "1"
    assert CONF_KEY not in spark.conf.getAll


def test_overlapping_scopes_restore_settings_after_last_exit(spark):
    first_scope = scoped_settings(spark, {CONF_KEY: 1})
    second_scope = scoped_settings(spark, {CONF_KEY: 1})
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get(CONF_KEY) == "1"
    assert CONF_KEY not in spark.conf.getAll


def test_parallel_jobs_preserve_order_limit_concurrency_and_inherit_local_properties(
    spark,
):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def job(n):
        barrier.wait()
        return (
            spark.range(n).count(),
            sc.getLocalProperty("owner"),
            threading.get_ident(),
        )

    sc.setLocalProperty("owner", "caller")
    counts, owners, thread_ids = zip(
        *run_in_parallel(spark, job, [4, 3, 2, 1], at_once=2)
    )
    sc.setLocalProperty("owner", None)
    assert (counts, set(owners), len(set(thread_ids))) == ((4, 3, 2, 1), {"caller"}, 2)
