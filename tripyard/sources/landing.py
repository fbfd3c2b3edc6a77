"""Restore source files from tables into a landing directory, to replay them through the ingestion jobs.

Files are staged in a hidden directory and then renamed into place, so a file stream never sees a partial write.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.spread import LOT, repartition_to_cores
from tripyard.session import core_count, many_folders_settings, run_in_parallel
from tripyard.sources.storage import ScratchFolder

MAX_LINES_PER_PART = 5_000_000

_PART_KEYS = ("file_name", "part")


def restore_csv_files(
    lines: DataFrame, folder: str, lines_per_part: int | None = None
) -> None:
    """Restore CSV files from a line archive (``file_name``, ``line_no``, ``line_text``), gzipped if named ``.gz``.

    A file too large for one task becomes a directory of that name, with ordered part files that each repeat the header.
    By default the part size scales with the archive, to give a few parts per core.
    """
    spark = lines.sparkSession
    parts_df = _split_into_parts(lines, lines_per_part)
    with ScratchFolder(spark, folder, "_restoring") as scratch, many_folders_settings(
        spark
    ):
        run_in_parallel(
            spark,
            lambda codec: _write_parts(parts_df, codec, f"{scratch.root}/{codec}"),
            ["gzip", "none"],
        )
        paths = scratch.glob(f"{scratch.root}/*/file_name=*/part=*/*")
        part_files = sorted((*_parse_partition_values(path), path) for path in paths)
        for name, group in itertools.groupby(part_files, key=lambda entry: entry[0]):
            if "/" in name:
                raise ValueError(f"{name!r} is a path, and would land outside {folder}")
            _move_into_place(
                scratch,
                {int(part): path for _, part, path in group},
                f"{folder}/{name}",
            )


def replay_parquet_months(
    trips: DataFrame, folder: str, suffix: str = ""
) -> Iterator[str]:
    """Publish one dataset per iteration as ``<dataset><suffix>.parquet``, in name order, and yield its path."""
    spark = trips.sparkSession
    with ScratchFolder(spark, folder, "_restoring") as scratch:
        with many_folders_settings(spark):
            repartition_to_cores(trips).write.partitionBy("dataset").parquet(
                f"{scratch.root}/months"
            )
        for month_dir in scratch.glob(f"{scratch.root}/months/dataset=*"):
            path = f"{folder}/{unquote(month_dir.rpartition('=')[2])}{suffix}.parquet"
            scratch.move(month_dir, path)
            yield path


def restore_parquet_months(
    trips: DataFrame, folder: str, suffix: str = ""
) -> list[str]:
    """Run ``replay_parquet_months`` to completion and return all paths."""
    return list(replay_parquet_months(trips, folder, suffix))


def _split_into_parts(lines: DataFrame, lines_per_part: int | None) -> DataFrame:
    """Assign each line a ``part`` number, and copy the header into every part after a file's first."""
    n_lines, max_line_no = lines.agg(F.count("*"), F.max("line_no")).first()
    part_size = lines_per_part or min(
        max(n_lines // (4 * core_count(lines.sparkSession)), LOT), MAX_LINES_PER_PART
    )
    parts_df = lines.withColumn("part", F.floor(F.col("line_no") / part_size))
    if not n_lines or max_line_no < part_size:
        return parts_df
    headerless_parts_df = (
        parts_df.filter(F.col("line_no") >= part_size).select(*_PART_KEYS).distinct()
    )
    return parts_df.unionByName(
        lines.filter(F.col("line_no") == 0).join(headerless_parts_df, "file_name")
    )


def _write_parts(lines: DataFrame, codec: str, path: str) -> None:
    """Write one text file per part, for the files that use ``codec``."""
    filtered_df = lines.filter(F.col("file_name").endswith(".gz") == (codec == "gzip"))
    sorted_df = filtered_df.repartition(*_PART_KEYS).sortWithinPartitions(
        *_PART_KEYS, "line_no"
    )
    sorted_df.drop("line_no").write.partitionBy(*_PART_KEYS).text(
        path, compression=codec
    )


def _parse_partition_values(path: str) -> list[str]:
    """Parse the partition values from a file's two ``column=value`` parent directories."""
    return [unquote(segment.partition("=")[2]) for segment in path.split("/")[-3:-1]]


def _move_into_place(
    scratch: ScratchFolder, part_paths: dict[int, str], target: str
) -> None:
    if len(part_paths) == 1:
        scratch.move(*part_paths.values(), target)
        return
    staging_dir = f"{scratch.root}/bundle"
    extension = "csv.gz" if target.endswith(".gz") else "csv"
    scratch.make_folder(staging_dir)
    for part_number, path in part_paths.items():
        scratch.move(path, f"{staging_dir}/part-{part_number:019}.{extension}")
    scratch.move(staging_dir, target)
