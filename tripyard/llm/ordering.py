"""Globally ordered operations that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.steps import get_shuffle_partitions


class IdRangePartitioner:
    """Partition documents into balanced ``doc_id`` ranges, one per shuffle partition.

    Boundaries are computed from the ids alone and then fixed, so other columns are evaluated only once and partition
    assignment is deterministic across task retries. ``last_ids`` holds the inclusive upper bounds in ascending order.
    """

    def __init__(self, docs: DataFrame) -> None:
        ids_df = docs.select(F.col("doc_id").cast("long")).dropna()
        partitioned_df = ids_df.repartitionByRange(
            get_shuffle_partitions(docs.sparkSession), "doc_id"
        )
        bounds_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
            F.max("doc_id").alias("last_id")
        )
        self.last_ids = sorted(row.last_id for row in bounds_df.collect())
        self.count = max(1, len(self.last_ids))

    def number_of(self, id_col: str) -> Column:
        """Return the zero-based range index for ``id_col``. Null ids map to the first range."""
        # Binary search over a single array literal, regardless of the number of ranges.
        upper_bounds = F.from_json(F.lit(str(self.last_ids)), "array<long>")
        strides = F.lit([1 << bit for bit in reversed(range(self.count.bit_length()))])

        def search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(upper_bounds, index + stride - 1) < F.col(id_col), index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), search_step)


def with_prefix_sums(
    df: DataFrame,
    block_col: str,
    order_by: Sequence[Column | str],
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``sum_cols``, add the exclusive prefix sum of ``column`` as ``name``.

    Rows are ordered by ``block_col`` and then by ``order_by``. Blocks are summed independently, and only the per-block
    totals are moved to a single partition.
    """

    def sum_preceding(column: str, window: Window) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    totals_df = df.groupBy(block_col).agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    offsets_df = totals_df.select(
        block_col,
        *(
            sum_preceding(name, Window.orderBy(block_col)).alias(name)
            for name in sum_cols
        ),
    )
    block_window = Window.partitionBy(block_col).orderBy(*order_by)
    return df.join(offsets_df, block_col).withColumns(
        {
            name: F.col(name) + sum_preceding(column, block_window)
            for name, column in sum_cols.items()
        }
    )
