"""Monthly loads into the lake. Each service's months load in one Spark job, and a rerun overwrites those months.

For ``years`` and ``months``, ``None`` selects everything delivered. Months with no source files are left unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.datasets import build_dataset_names, list_datasets, select_datasets
from tripyard.operators.audits import delivery_time_ranges
from tripyard.operators.cleaning import cleaning_rule
from tripyard.operators.conform import conform, retype, union_all, without_nan
from tripyard.operators.spread import repartition_gzip_files, repartition_to_cores
from tripyard.operators.time_parsing import TimeParser
from tripyard.services import SERVICES, Schema, Service
from tripyard.session import create_local_df
from tripyard.sources.csv_files import read_as_strings
from tripyard.sources.deliveries import detect_format, read_trips
from tripyard.sources.lake import Lake, PublishedMonth
from tripyard.sources.storage import Storage, base_name

IntFilter = Collection[int] | None


def clean_csv_months(
    landing_dir: str,
    lake: Lake,
    services: Iterable[str],
    years: IntFilter = None,
    months: IntFilter = None,
    any_time_format: bool = False,
) -> list[PublishedMonth]:
    """Cast CSV deliveries to their declared schema, drop zero-passenger trips and publish the result."""
    published = []
    for service, datasets, raw_df in _read_raw_csv_by_service(
        landing_dir, lake, services, years, months
    ):
        time_parser = TimeParser(service, any_time_format)
        trips = retype(time_parser.apply(raw_df), service.csv_schema)
        published += lake.publish(trips, datasets, keep=cleaning_rule(trips))
        time_parser.report()
    return published


def land_csv_months(
    landing_dir: str,
    lake: Lake,
    services: Iterable[str],
    years: IntFilter = None,
    months: IntFilter = None,
) -> list[PublishedMonth]:
    """Publish raw CSV deliveries, casting numeric columns but keeping all rows and leaving timestamps unparsed."""
    published = []
    for service, datasets, raw_df in _read_raw_csv_by_service(
        landing_dir, lake, services, years, months
    ):
        published += lake.publish(retype(raw_df, service.raw_schema), datasets)
    return published


def copy_parquet_months(
    source: str,
    lake: Lake,
    services: Iterable[str],
    years: IntFilter = None,
    months: IntFilter = None,
) -> list[PublishedMonth]:
    """Publish Parquet trips, replacing NaN with null. The ``source`` path or glob may use a ``{service}`` placeholder."""
    published = []
    for name in services:
        trips = read_trips(
            lake.spark, source.replace("{service}", name), SERVICES[name].csv_schema
        )
        published += publish_trips(
            trips, lake, select_datasets(list_datasets(trips), name, years, months)
        )
    return published


def publish_trips(
    trips: DataFrame,
    lake: Lake,
    datasets: Sequence[str] | None = None,
    clean: bool = False,
) -> list[PublishedMonth]:
    """Publish ``datasets`` (default: all) from a file scan, with NaN as null. ``clean`` drops zero-passenger trips."""
    datasets = list_datasets(trips) if datasets is None else datasets
    selected_df = without_nan(
        repartition_to_cores(trips.filter(F.col("dataset").isin(*datasets)))
    )
    return lake.publish(
        selected_df, datasets, keep=cleaning_rule(trips) if clean else None
    )


def publish_with_parsed_timestamps(
    trips: DataFrame, service: Service, lake: Lake
) -> dict[str, int]:
    """Parse timestamp strings in any common format, publish the trips and return parse failure counts per column."""
    datasets = list_datasets(trips)
    time_parser = TimeParser(service, any_format=True)
    if not datasets:
        return dict.fromkeys((service.pickup, service.dropoff), 0)
    lake.publish(time_parser.apply(without_nan(repartition_to_cores(trips))), datasets)
    return time_parser.report()


def publish_reissues(
    reissued_df: DataFrame, lake: Lake, schema: Schema
) -> list[PublishedMonth]:
    """Overwrite or add each reissued month in full, conformed to the ``schema`` of the lake's other months."""
    return publish_trips(conform(reissued_df, {**schema, "dataset": "string"}), lake)


def backfill_clean_months(
    landing_dir: str,
    lake: Lake,
    services: Sequence[str],
    years: Collection[int],
    months: Collection[int],
) -> DataFrame:
    """Run ``clean_csv_months`` and report the rows read and current lake statistics for every requested month."""
    rows_read = {
        month.dataset: month.rows_read
        for month in clean_csv_months(landing_dir, lake, services, years, months)
    }
    requested = [
        (dataset, rows_read.get(dataset, 0))
        for dataset in build_dataset_names(services, years, months)
    ]
    lake_stats = union_all(
        delivery_time_ranges(
            lake.read(
                build_dataset_names([service.name], years, months), service.csv_schema
            ),
            service.pickup,
        )
        for service in map(SERVICES.get, services)
    )
    return (
        create_local_df(lake.spark, requested, "dataset string, rows_read bigint")
        .join(
            lake_stats.withColumnRenamed("n_rows", "rows_published"), "dataset", "left"
        )
        .na.fill(0, ["rows_published"])
    )


def _read_raw_csv_by_service(
    landing_dir: str,
    lake: Lake,
    services: Iterable[str],
    years: IntFilter,
    months: IntFilter,
) -> Iterator[tuple[Service, list[str], DataFrame]]:
    """Yield (service, datasets, all-string DataFrame) for each service with CSV files in the selected months."""
    paths_by_name = {
        base_name(path): path
        for path in Storage(lake.spark, landing_dir).glob(f"{landing_dir}/*")
    }
    csv_names = [name for name in paths_by_name if detect_format(name) == "csv"]
    for service in (SERVICES[name] for name in services):
        if datasets := select_datasets(csv_names, service.name, years, months):
            paths = [
                paths_by_name[name]
                for name in csv_names
                if name.startswith(tuple(datasets))
            ]
            raw_df = read_as_strings(lake.spark, paths, service.csv_schema).drop(
                "file_name"
            )
            yield service, datasets, repartition_gzip_files(raw_df)
