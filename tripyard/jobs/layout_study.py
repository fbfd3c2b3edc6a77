"""Collect file scan metrics to compare table layouts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class ScanMetrics(NamedTuple):
    """Metrics reported by Spark for one query execution.

    ``files_opened`` and ``bytes_in_files`` are the count and total size of the files left after partition pruning.
    ``rows_scanned`` is the scan output after Parquet row group and page skipping, so it shows the effect of clustering.
    """

    files_opened: int
    bytes_in_files: int
    rows_scanned: int
    result_rows: int


def measure_scan(query: DataFrame) -> ScanMetrics:
    """Execute ``query`` and return its file scan metrics. The query must not have been executed before."""
    execution = query._jdf.queryExecution()
    result_rows = execution.toRdd().count()
    plan = execution.executedPlan()
    leaves = (
        plan.inputPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).collectLeaves()
    metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]

    def sum_metric(name: str) -> int:
        return sum(
            scan.apply(name).value() for scan in metrics if scan.contains("numFiles")
        )

    return ScanMetrics(
        sum_metric("numFiles"),
        sum_metric("filesSize"),
        sum_metric("numOutputRows"),
        result_rows,
    )
