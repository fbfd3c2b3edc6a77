"""Isolated workspace for a single run's intermediate files and tables, on storage shared by all executors."""

from __future__ import annotations

import atexit
import itertools
import tempfile
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources.lake import Lake
from tripyard.sources.storage import ScratchFolder
from tripyard.sources.warehouse import Table, create_database


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripyard-"))
    return sc.getCheckpointDir()


class Workspace:
    """A unique scratch directory under the checkpoint directory, with its own warehouse database.

    When used as a context manager, the workspace is deleted on exit. Otherwise it persists for the lifetime of the
    application, so that lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = ScratchFolder(spark, get_checkpoint_dir(spark), "tripyard")
        self._steps = itertools.count()
        self._cleanups = ExitStack()
        self.name = self._folder.name

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.sql(f"DROP DATABASE IF EXISTS {self.name} CASCADE")
        self._folder.discard()
        self._cleanups.close()

    def at_end(self, cleanup: Callable[[], None]) -> None:
        """Register ``cleanup`` to run once, on context manager exit or otherwise at application shutdown."""
        self._cleanups.callback(cleanup)
        atexit.register(self._cleanups.close)

    def path(self, name: str) -> str:
        """Return the full path of a file or directory in this workspace."""
        return f"{self._folder.root}/{name}"

    def database(self) -> str:
        """Return the name of this workspace's warehouse database, creating the database on first use."""
        create_database(self._spark, self.name, self.path("warehouse"))
        return self.name

    def table(self, name: str) -> Table:
        """Return a handle to the named table in this workspace's database."""
        return Table(self._spark, f"{self.database()}.{name}")

    def lake(self) -> Lake:
        """Return a data lake stored under this workspace's directory."""
        return Lake(self._spark, self.path("lake"))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate its lineage. The result survives executor loss."""
        path = self.path(f"step-{next(self._steps)}")
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
