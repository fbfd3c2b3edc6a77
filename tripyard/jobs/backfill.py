"""Resumable backfill of trip data into the lake."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.datasets import parse_dataset_year, list_datasets
from tripyard.jobs.lake_loads import publish_trips
from tripyard.operators.audits import control_totals
from tripyard.session import create_local_df
from tripyard.sources.lake import Lake
from tripyard.sources.storage import Storage

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "dataset string, published_by_run int"


class Backfill:
    """Load cleaned trips into a lake and track completed months in a ledger stored in that lake.

    A month is recorded in the ledger only after its files are committed. If a run is interrupted, the next run
    overwrites any output for unrecorded months, so each month ends up loaded exactly once.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._spark = lake.spark
        self._ledger_path = f"{lake.root}/_backfill/ledger"

    def ledger(self) -> DataFrame:
        """Return one row per completed ``dataset``, with the number of the run that published it."""
        if not Storage(self._spark, self._ledger_path).exists(self._ledger_path):
            return create_local_df(self._spark, [], _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger_path)

    def run(
        self, source_dfs: Sequence[DataFrame], run_number: int | None = None
    ) -> list[str]:
        """Publish the pending datasets in ``source_dfs`` (one DataFrame per service) and return their names.

        Datasets are batched by year and source, oldest year first, with one Spark job and one ledger write per batch.
        Months in a batch load in parallel, and an interruption loses at most that batch. ``run_number`` defaults to
        the highest run number in the ledger plus one.
        """
        completed = dict(self.ledger().collect())
        run_number = run_number or max(completed.values(), default=0) + 1
        batches: dict[tuple[int, int], list[str]] = {}
        for source_index, trips_df in enumerate(source_dfs):
            for dataset in list_datasets(trips_df):
                if dataset not in completed:
                    batches.setdefault(
                        (parse_dataset_year(dataset), source_index), []
                    ).append(dataset)
        log.info(
            "run %d: %d months finished, %d to load",
            run_number,
            len(completed),
            sum(map(len, batches.values())),
        )

        for (_, source_index), datasets in sorted(batches.items()):
            publish_trips(source_dfs[source_index], self._lake, datasets, clean=True)
            entries_df = create_local_df(
                self._spark,
                [(dataset, run_number) for dataset in datasets],
                _LEDGER_SCHEMA,
            )
            entries_df.coalesce(1).write.parquet(self._ledger_path, "append")
        return sorted(dataset for datasets in batches.values() for dataset in datasets)

    def report(self) -> DataFrame:
        """Return the ledger joined with each dataset's row count and billed total from the lake."""
        totals_df = control_totals(
            self._lake.read(schema={"total_amount": "double"}), ["dataset"], "n_rows"
        )
        return (
            self.ledger()
            .join(totals_df, "dataset", "left")
            .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
        )
