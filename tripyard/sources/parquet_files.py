"""Read Parquet files with schema drift.

A single scan would drop columns missing from its first file, and fail if a column is an integer in one file and a
double in another. Instead, the executors read every file's footer, and files are scanned in schema-compatible groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripyard.services import Schema
from tripyard.session import many_folders_settings, run_in_parallel
from tripyard.sources.storage import Storage, base_name


@dataclass(frozen=True)
class FileGroup:
    """Files or directories readable in one scan with ``schema``. ``base`` is the base path for partition discovery."""

    schema: StructType
    paths: tuple[str, ...]
    base: str | None = None

    @property
    def columns(self) -> Schema:
        """A mapping of lowercase column names to data types."""
        return {
            field.name.lower(): field.dataType.simpleString() for field in self.schema
        }

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read this group's files into a DataFrame."""
        with many_folders_settings(spark):
            return (
                spark.read.options(**_base_option(self.base))
                .schema(self.schema)
                .parquet(*self.paths)
            )


def group_by_schema(
    spark: SparkSession, paths: Iterable[str], base_path: str | None = None
) -> list[FileGroup]:
    """Split ``paths`` into groups with no column type conflicts. Takes a single Spark job if there are no conflicts."""
    paths_by_schema = defaultdict(list)
    with many_folders_settings(spark):
        for group in _find_compatible_groups(spark, sorted(paths), base_path):
            paths_by_schema[group.schema, group.base] += group.paths
    return [
        FileGroup(schema, tuple(group_paths), base)
        for (schema, base), group_paths in paths_by_schema.items()
    ]


def scans_by_schema(
    spark: SparkSession, paths: Iterable[str], base_path: str | None = None
) -> list[DataFrame]:
    """Return one DataFrame per ``group_by_schema`` group, ready for ``union_with_schema_drift``."""
    return [group.scan(spark) for group in group_by_schema(spark, paths, base_path)]


def _find_compatible_groups(
    spark: SparkSession, paths: Sequence[str], base_path: str | None
) -> list[FileGroup]:
    """Try to merge the schemas. On a conflict, recursively bisect the paths, or the contents of a single directory."""
    if not paths:
        return []
    try:
        merged_df = spark.read.options(**_base_option(base_path)).parquet(
            *paths, mergeSchema=True
        )
        return [FileGroup(merged_df.schema, tuple(paths), base_path)]
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    if len(paths) == 1:
        (folder,) = paths
        paths = Storage(spark, folder).glob(f"{folder}/*")
        if all("=" in base_name(path) for path in paths):
            base_path = base_path or folder
    halves = paths[: len(paths) // 2], paths[len(paths) // 2 :]
    left, right = run_in_parallel(
        spark, lambda half: _find_compatible_groups(spark, half, base_path), halves
    )
    return left + right


def _base_option(base_path: str | None) -> dict[str, str]:
    return {"basePath": base_path} if base_path else {}
