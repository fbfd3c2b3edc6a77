"""Load data from the lake and from delivered files into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripyard.datasets import select_datasets
from tripyard.jobs.lake_loads import IntFilter, clean_csv_months, land_csv_months
from tripyard.operators.cleaning import fill_passenger_count
from tripyard.operators.conform import without_nan
from tripyard.operators.lookup import Lookup
from tripyard.operators.trips import combine_services
from tripyard.operators.zones import with_zone_names
from tripyard.services import SERVICES, Service
from tripyard.sources.deliveries import read_deliveries
from tripyard.sources.external import (
    define_csv_table,
    define_parquet_table,
    read_csv_table_for_load,
)
from tripyard.sources.lake import Lake, PublishedMonth
from tripyard.sources.storage import Storage, base_name
from tripyard.sources.warehouse import Layout, Table
from tripyard.workspace import Workspace

log = logging.getLogger(__name__)

ALL_SERVICES_COLUMNS = (
    "service",
    "dataset",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "puzone",
    "dozone",
    "trip_distance",
)


@dataclass(frozen=True)
class AppendReport:
    """The number of rows appended, and how many had a null passenger count before and after filling."""

    rows: int = 0
    missing_before: int = 0
    missing_after: int = 0


def fill_nulls_and_append(trips: DataFrame, table: Table) -> AppendReport:
    """Fill missing passenger counts with 0 and append ``trips``, widening the table schema if needed.

    Rows are not deduplicated, so a rerun appends duplicates.
    """
    before_fill = Observation()
    after_fill = Observation()
    null_count = F.count_if(F.isnull("passenger_count"))
    observed_df = without_nan(trips).observe(
        before_fill, F.count("*").alias("rows"), null_count.alias("missing_before")
    )
    table.append_widening(
        fill_passenger_count(observed_df).observe(
            after_fill, null_count.alias("missing_after")
        )
    )
    report = AppendReport(**before_fill.get, **after_fill.get)
    log.info("%s: %s", table.name, report)
    return report


def append_lake_months(
    lake: Lake,
    table: Table,
    service: str,
    years: IntFilter = None,
    months: IntFilter = None,
) -> AppendReport:
    """Load the selected lake months with ``fill_nulls_and_append``. Months missing from the lake are skipped."""
    datasets = select_datasets(lake.datasets(), service, years, months)
    if not datasets:
        log.warning("%s has none of the requested %s months", lake.root, service)
        return AppendReport()
    return fill_nulls_and_append(lake.read(datasets), table)


def append_parquet_months(
    landing_dir: str, datasets: Collection[str], table: Table
) -> Table:
    """Append the Parquet deliveries of ``datasets`` unchanged, widening types and adding columns to avoid data loss."""
    spark = table.spark
    parquet_paths = Storage(spark, landing_dir).glob(f"{landing_dir}/*.parquet")
    if paths := [
        path for path in parquet_paths if base_name(path).startswith(tuple(datasets))
    ]:
        table.append_widening(read_deliveries(spark, paths, {}).drop("file_name"))
    return table


def load_csv_through_lake(
    landing_dir: str,
    lake: Lake,
    table: Table,
    service: str,
    years: IntFilter = None,
    months: IntFilter = None,
) -> tuple[list[PublishedMonth], AppendReport]:
    """Publish cleaned CSV deliveries to the lake, then append them to ``table`` with missing passenger counts as 0."""
    published = clean_csv_months(landing_dir, lake, [service], years, months)
    trips = lake.read(
        [month.dataset for month in published], SERVICES[service].csv_schema
    )
    return published, fill_nulls_and_append(trips, table)


def register_csv_months(
    landing_dir: str,
    lake: Lake,
    database: str,
    services: Iterable[str],
    years: IntFilter = None,
    months: IntFilter = None,
) -> dict[PublishedMonth, Table]:
    """Land raw CSV deliveries and register each non-empty month as an external table named after its dataset."""
    return {
        month: define_parquet_table(
            Table(lake.spark, f"{database}.{month.dataset}"), month.path
        )
        for month in land_csv_months(landing_dir, lake, services, years, months)
        if month.rows_published
    }


def partition_csv_files(
    landing_dir: str, patterns: Sequence[str], service: Service, table: Table
) -> Table:
    """Define ``<table>_external`` over the matching CSV files and load it into ``table``, partitioned by pickup day."""
    external = define_csv_table(
        Table(table.spark, f"{table.name}_external"),
        landing_dir,
        patterns,
        service.csv_schema,
    )
    with Workspace(table.spark) as workspace:
        # Materialize to avoid parsing the CSV twice, since a partitioned write counts the days first.
        return table.replace(
            workspace.materialize(read_csv_table_for_load(external)),
            Layout(service.pickup),
        )


def build_all_services_table(
    trips_by_service: Mapping[str, DataFrame], zones: Lookup, table: Table
) -> Table:
    """Create or replace one table with the timestamps, locations, zone names and distance of every service's trips."""
    return table.replace(
        with_zone_names(combine_services(trips_by_service), zones).select(
            *ALL_SERVICES_COLUMNS
        )
    )
