"""Merge reissued months into time-partitioned tables.

Deliveries contain late-arriving and misdated trips, so a partition can hold rows from several deliveries. Only
partitions containing old or new rows of a reissued dataset are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.datasets import list_datasets
from tripyard.operators.conform import conform
from tripyard.sources.warehouse import Period, Table


@dataclass(frozen=True)
class MergePlan:
    """The partitions affected by a reissue and their full contents after the merge."""

    periods: list[Period]
    rows: DataFrame


def prepare_merge(table: Table, reissued_df: DataFrame) -> MergePlan:
    """Plan a merge that replaces the rows in ``table`` for each dataset in ``reissued_df``. Nothing is written."""
    existing_df = table.read()
    incoming_df = conform(reissued_df, dict(existing_df.dtypes))
    is_replaced = F.col("dataset").isin(list_datasets(reissued_df))
    periods = list(
        table.partitioned_layout().periods_in(
            existing_df.filter(is_replaced).unionByName(incoming_df)
        )
    )
    return MergePlan(
        periods,
        table.read_periods(periods).filter(~is_replaced).unionByName(incoming_df),
    )


def merge_reissues(table: Table, reissued_df: DataFrame) -> list[Period]:
    """Replace the reissued datasets' rows in ``table`` and return the affected partitions. The merge is idempotent."""
    plan = prepare_merge(table, reissued_df)
    table.replace_periods(plan.rows, plan.periods)
    return plan.periods
