"""Dataset names. A dataset is one service's delivery for one month, such as ``green_tripdata_2019-01``."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

DATASET_PATTERN = r"^([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})"
"""Matches a dataset name at the start of a string, capturing the service, year and month."""

OBSERVED_DATASETS = 10_000
"""Maximum datasets that ``observe_dataset_counts`` reports. Above this, ``count_rows_by_dataset`` rescans the data."""


def format_dataset_name(service: str, year: int, month: int) -> str:
    """Return the dataset name for a service, year and month."""
    return f"{service}_tripdata_{year:04}-{month:02}"


def parse_dataset_year(dataset: str) -> int:
    """Extract the year from a dataset name."""
    return int(dataset[-len("YYYY-MM") : -len("-MM")])


def build_dataset_names(
    services: Iterable[str], years: Collection[int], months: Collection[int]
) -> list[str]:
    """Return sorted, distinct dataset names for every combination of service, year and month."""
    return sorted(
        {
            format_dataset_name(service, year, month)
            for service in services
            for year in years
            for month in months
        }
    )


def select_datasets(
    names: Iterable[str],
    service: str,
    years: Collection[int] | None = None,
    months: Collection[int] | None = None,
) -> list[str]:
    """Return the distinct dataset prefixes of ``names``, filtered by service, years and months (``None`` for all)."""
    matches = filter(None, (re.match(DATASET_PATTERN, name) for name in names))
    return sorted(
        {
            match[0]
            for match in matches
            if match[1] == service
            and (years is None or int(match[2]) in years)
            and (months is None or int(match[3]) in months)
        }
    )


def observe_dataset_counts(trips_df: DataFrame, observation: Observation) -> DataFrame:
    """Attach ``observation`` to collect per-dataset row counts when ``trips_df`` is written. Rows are unchanged.

    Observations do not support grouping, so this uses an ``approx_top_k`` sketch, which is exact below its capacity.
    """
    dataset_counts = F.call_function(
        "approx_top_k",
        "dataset",
        F.lit(OBSERVED_DATASETS),
        F.lit(2 * OBSERVED_DATASETS),
    )
    return trips_df.observe(
        observation, dataset_counts.alias("sizes"), F.count("*").alias("n_rows")
    )


def count_rows_by_dataset(
    trips_df: DataFrame, observation: Observation | None = None
) -> dict[str, int]:
    """Return row counts by dataset, sorted by name. The result stays small, with one entry per service and month.

    Skips the scan if the ``observation`` from ``observe_dataset_counts`` attributes every row to a named dataset.
    """
    if observation:
        observed_counts = {
            name: n_rows for name, n_rows in observation.get["sizes"] if name
        }
        if sum(observed_counts.values()) == observation.get["n_rows"]:
            return dict(sorted(observed_counts.items()))
    return dict(sorted(trips_df.groupBy("dataset").count().collect()))


def list_datasets(trips_df: DataFrame) -> list[str]:
    """Return the sorted, distinct dataset names in ``trips_df``.

    Raises ``ValueError`` if any row has no dataset name. Jobs overwrite and filter rows by dataset, so unrelated files
    would otherwise be treated as a single dataset.
    """
    names = [name for (name,) in trips_df.select("dataset").distinct().collect()]
    validate_dataset_names(names)
    return sorted(names)


def validate_dataset_names(datasets: Iterable[str | None]) -> None:
    """Raise ``ValueError`` if any dataset name is null or empty."""
    if not all(datasets):
        raise ValueError(
            "some trips have no dataset: it is neither a column nor the start of their file's name"
        )
