"""Column expressions derived from file and dataset names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.datasets import DATASET_PATTERN
from tripyard.functions.casts import text_literal


def source_file_name() -> Column:
    """Return each row's source file name, or the parent directory name for ``part-*`` files."""
    file_name = F.col("_metadata.file_name")
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Lake partition directories are named dataset=<name>.
    encoded = F.when(
        file_name.startswith("part-"), F.substring_index(parent_dir, "dataset=", -1)
    ).otherwise(file_name)
    # A plus sign is literal in URI-encoded paths, so escape it to stop url_decode from turning it into a space.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def extract_dataset_name(file_name: Column | str) -> Column:
    """Extract a file name's dataset prefix, up to and including ``YYYY-MM``, or an empty string if it has none."""
    return F.regexp_extract(file_name, DATASET_PATTERN, 0)


def extract_dataset_parts(dataset_col: str) -> dict[str, Column]:
    """Parse a dataset name into ``service``, ``file_year`` and ``file_month`` columns."""
    service, year, month = (
        F.regexp_extract(dataset_col, DATASET_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "service": service,
        "file_year": year.try_cast("int"),
        "file_month": month.try_cast("int"),
    }


def dataset_month(dataset_col: str) -> Column:
    """Return the first day of the month in a dataset name."""
    return F.concat(
        F.right(F.col(dataset_col), F.lit(len("YYYY-MM"))), F.lit("-01")
    ).try_cast("date")


def dataset_index(datasets: Iterable[str]) -> Column:
    """Return the zero-based index of each row's ``dataset`` in ``datasets``."""
    return F.expr(
        f"int(array_position(array({', '.join(map(text_literal, datasets))}), dataset)) - 1"
    )


def dataset_name_for_date(service: Column, day: Column) -> Column:
    """Return the dataset name for ``service`` and the month containing ``day``, or null if ``day`` is null."""
    return F.when(
        day.isNotNull(),
        F.format_string("%s_tripdata_%04d-%02d", service, F.year(day), F.month(day)),
    )
