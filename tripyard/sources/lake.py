"""The data lake: gzip Parquet on any Hadoop file system, with one ``dataset=<name>`` partition per monthly delivery."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.datasets import validate_dataset_names
from tripyard.functions.casts import to_ddl
from tripyard.operators.conform import union_with_schema_drift
from tripyard.services import Schema
from tripyard.session import create_local_df, many_folders_settings
from tripyard.sources.parquet_files import scans_by_schema
from tripyard.sources.storage import Storage

log = logging.getLogger(__name__)

COMPRESSION = "gzip"


@dataclass(frozen=True)
class PublishedMonth:
    """The output path and row counts for one published dataset."""

    dataset: str
    path: str
    rows_read: int
    rows_published: int


class Lake:
    """A data lake directory that services can share. Loads overwrite whole partitions, so they are idempotent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.qualified(root)

    def folder(self, dataset: str) -> str:
        """Return the partition path for ``dataset``."""
        return f"{self.root}/dataset={dataset}"

    def datasets(self, patterns: Sequence[str] = ("*",)) -> list[str]:
        """List the stored datasets whose names match any of the glob ``patterns``, without opening any files."""
        names = (
            path.rpartition("=")[2] for path in self._storage.glob(self.folder("*"))
        )
        return [
            name
            for name in names
            if any(fnmatchcase(name, pattern) for pattern in patterns)
        ]

    def read(
        self, patterns: Sequence[str] = ("*",), schema: Schema | None = None
    ) -> DataFrame:
        """Read only the matching partitions into a DataFrame with a ``dataset`` column.

        Partitions with schema drift are read using their widest schema. Passing ``schema`` skips per-partition
        schema inference and returns an empty DataFrame instead of raising if nothing matches.
        """
        datasets = self.datasets(patterns)
        schema_ddl = to_ddl({**schema, "dataset": "string"}) if schema else None
        if not datasets:
            if not schema_ddl:
                raise FileNotFoundError(
                    f"no dataset in {self.root} matches {list(patterns)}"
                )
            return create_local_df(self.spark, [], schema_ddl)
        if self.is_fed_by_stream():
            return self.spark.read.load(self.root, "parquet", schema_ddl).filter(
                F.col("dataset").isin(datasets)
            )
        partition_paths = list(map(self.folder, datasets))
        if not schema_ddl:
            return union_with_schema_drift(
                scans_by_schema(self.spark, partition_paths, self.root)
            )
        with many_folders_settings(self.spark):
            return self.spark.read.load(
                partition_paths, "parquet", schema_ddl, basePath=self.root
            )

    def publish(
        self, trips: DataFrame, datasets: Sequence[str], keep: Column | None = None
    ) -> list[PublishedMonth]:
        """Overwrite the partitions in ``datasets`` with ``trips`` filtered by ``keep``, leaving the others untouched.

        Partitions are replaced only after every task has succeeded. Rows are counted during the write to avoid a
        second pass.
        """
        if self.is_fed_by_stream():
            raise ValueError(
                f"{self.root} is written by a stream, whose readers would not see these months"
            )
        validate_dataset_names(datasets)
        if not datasets:
            return []
        observation = Observation()
        dataset_col = F.col("dataset")
        keep = F.lit(True) if keep is None else keep
        observed_df = trips.filter(dataset_col.isin(*datasets)).observe(
            observation,
            _value_counts(dataset_col, len(datasets)).alias("read"),
            _value_counts(F.when(keep, dataset_col), len(datasets)).alias("kept"),
        )
        writer = (
            observed_df.filter(keep)
            .write.partitionBy("dataset")
            .option("partitionOverwriteMode", "dynamic")
        )
        with many_folders_settings(self.spark):
            writer.parquet(self.root, "overwrite", compression=COMPRESSION)

        read = dict(observation.get["read"])
        written = dict(observation.get["kept"])
        months = [
            PublishedMonth(
                name, self.folder(name), read.get(name, 0), written.get(name, 0)
            )
            for name in datasets
        ]
        for month in months:
            # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
            if month.rows_published == 0 and self._storage.exists(month.path):
                trips.drop("dataset").limit(0).write.parquet(
                    month.path, "overwrite", compression=COMPRESSION
                )
            log.info("%s", month)
        return months

    def is_fed_by_stream(self) -> bool:
        """Return whether this lake is a streaming sink, whose readers see only files committed to its metadata log."""
        return self._storage.exists(f"{self.root}/_spark_metadata")


def _value_counts(column: Column, n_distinct: int) -> Column:
    """Count rows per value. Observations cannot group, so use ``approx_top_k``, which is exact below its capacity."""
    n_with_null = n_distinct + 1
    return F.call_function(
        "approx_top_k", column, F.lit(n_with_null), F.lit(2 * n_with_null)
    )
