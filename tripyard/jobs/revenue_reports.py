"""Materialized revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs.reissues import prepare_merge
from tripyard.operators.revenue import (
    monthly_revenue,
    revenue_from_subtotals,
    revenue_subtotals,
)
from tripyard.operators.trips import combine_services
from tripyard.services import GREEN, YELLOW, Service
from tripyard.sources.deliveries import read_trips
from tripyard.sources.warehouse import Layout, Period, Table
from tripyard.workspace import Workspace

REPORT_LAYOUT = Layout.monthly_summary("revenue_month")


def write_service_revenue(
    spark: SparkSession, green_input: str, yellow_input: str, output: str
) -> DataFrame:
    """Write a monthly revenue report for green and yellow taxis to the new directory ``output`` and read it back."""
    inputs = (GREEN, green_input), (YELLOW, yellow_input)
    trips = combine_services(
        {
            service.name: read_trips(spark, path, service.csv_schema)
            for service, path in inputs
        }
    )
    report = monthly_revenue(trips, "pickup_datetime", by=["service"])
    report.write.parquet(output)
    return spark.read.schema(report.schema).parquet(output)


class StoredRevenueReport:
    """A report table, partitioned by month, that refreshes incrementally without rereading other months' trips.

    A companion table, ``<name>_subtotals``, stores each dataset's contribution to each report row.
    """

    def __init__(self, table: Table, service: Service) -> None:
        self.table = table
        self._subtotals = Table(table.spark, f"{table.name}_subtotals")
        self._pickup = service.pickup

    def build(self, trips: DataFrame) -> None:
        """Create or replace the report from all ``trips``."""
        self._subtotals.replace(revenue_subtotals(trips, self._pickup), REPORT_LAYOUT)
        self.table.replace(
            revenue_from_subtotals(self._subtotals.read()), REPORT_LAYOUT
        )

    def refresh(self, reissued_df: DataFrame) -> list[Period]:
        """Update, insert and delete report rows to reflect the reissued datasets, and return the affected months."""
        with Workspace(self.table.spark) as workspace:
            plan = prepare_merge(
                self._subtotals,
                workspace.materialize(revenue_subtotals(reissued_df, self._pickup)),
            )
            # Write the subtotals last: a retry needs the old ones to determine which months to refresh.
            self.table.replace_periods(revenue_from_subtotals(plan.rows), plan.periods)
            self._subtotals.replace_periods(plan.rows, plan.periods)
        return plan.periods
