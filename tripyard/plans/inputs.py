"""Inputs shared by several plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs.warehouse_loads import partition_csv_files
from tripyard.operators.lookup import Lookup
from tripyard.operators.trips import combine_services
from tripyard.operators.zones import zone_names
from tripyard.services import YELLOW
from tripyard.sources.landing import restore_csv_files
from tripyard.sources.tables import load_lines, load_table, load_trips
from tripyard.sources.warehouse import Table
from tripyard.workspace import Workspace

TWO_YELLOW_YEARS = ("yellow_tripdata_2019-*", "yellow_tripdata_2020-*")


def load_zones(spark: SparkSession, data_dir: str) -> Lookup:
    """Load the lookup from location ID to zone name."""
    return zone_names(load_table(spark, data_dir, "zone_lookup"))


def load_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips of all four services with standardised column names."""
    return combine_services(load_trips(spark, data_dir))


def restore_landing(
    spark: SparkSession, data_dir: str, workspace: Workspace, *prefixes: str
) -> str:
    """Restore the archived CSV files whose names start with one of ``prefixes``, and return the landing directory."""
    landing = workspace.path("landing")
    restore_csv_files(load_lines(spark, data_dir, *prefixes), landing)
    return landing


def partition_yellow_csv(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> Table:
    """Load the 2019 and 2020 yellow CSV files, via an external table, into a table partitioned by pickup date."""
    landing = restore_landing(spark, data_dir, workspace, "yellow_tripdata_")
    return partition_csv_files(
        landing, TWO_YELLOW_YEARS, YELLOW, workspace.table("yellow_tripdata")
    )
