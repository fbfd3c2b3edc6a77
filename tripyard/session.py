"""SparkSession helpers for session creation, scoped configuration and running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

# Maps (session, config key) to the active overrides, newest first, followed by the original value.
_open_scopes: dict[tuple[SparkSession, str], list[str | None]] = {}
_scopes_lock = threading.Lock()


def get_or_create_session(
    app_name: str = "tripyard", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create the session. Configure master, memory and catalog through ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers and gives the optimizer size statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], at_once: int = 8
) -> list[R]:
    """Run ``job`` on each item in up to ``at_once`` threads, so executors do not idle between independent jobs.

    The jobs inherit the caller's job group and scheduler pool, and are cancelled with that group.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit.

    Overrides are visible to all threads using the session, so use this only for tuning that cannot affect results.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_scoped_setting(spark, key, str(value)))
        yield


def many_folders_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for listing or writing hundreds of directories, where per-file overhead dominates.

    By default, Spark starts one listing task per directory and coalesces a small shuffle into a single task that
    writes every file sequentially. These settings give both operations about one task per core.
    """
    return scoped_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": core_count(
                spark
            ),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    )


@contextmanager
def _scoped_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override one setting. If scopes overlap across threads, the last to exit restores the original value."""
    with _scopes_lock:
        values = _open_scopes.setdefault((spark, key), [spark.conf.get(key, None)])
        spark.conf.set(key, value)
        values.insert(0, value)
    try:
        yield
    finally:
        with _scopes_lock:
            values.remove(value)
            if values[0] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[0])
            if len(values) == 1:
                del _open_scopes[spark, key]
