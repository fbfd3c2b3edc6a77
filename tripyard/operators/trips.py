"""Trip-level transformations: common columns across services, dates, durations and top-N rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import duration_hours, duration_seconds
from tripyard.operators.conform import union_with_schema_drift, without_nan
from tripyard.services import SERVICES, Service


def combine_services(trips_by_service: Mapping[str, DataFrame]) -> DataFrame:
    """Union the trips of several services, keyed by service name.

    Adds ``service`` and maps service-specific columns to ``pickup_datetime``, ``dropoff_datetime`` and
    ``trip_distance``. Columns missing from a service are filled with null.
    """
    return union_with_schema_drift(
        [
            _standardise_columns(df, SERVICES[name])
            for name, df in trips_by_service.items()
        ]
    )


def with_dates(trips: DataFrame, service: Service) -> DataFrame:
    """Add ``pickup_date`` and ``dropoff_date``."""
    return trips.withColumns(
        {
            "pickup_date": F.to_date(service.pickup),
            "dropoff_date": F.to_date(service.dropoff),
        }
    )


def with_durations(trips: DataFrame, service: Service) -> DataFrame:
    """Add ``diff_in_seconds`` and ``diff_in_hours``. Zero, negative and outlier durations are kept as is."""
    columns = service.pickup, service.dropoff
    return trips.withColumns(
        {
            "diff_in_seconds": duration_seconds(*columns),
            "diff_in_hours": duration_hours(*columns),
        }
    )


def top_rows(
    df: DataFrame, order_col: str, ties: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the ``n`` rows with the highest ``order_col``, ignoring nulls and NaNs.

    Ties are broken by the ``ties`` columns, ascending with nulls last. Each task keeps only its local top rows, so
    there is no global sort.
    """
    non_null_df = without_nan(df).filter(F.col(order_col).isNotNull())
    return non_null_df.orderBy(F.desc(order_col), *map(F.asc_nulls_last, ties)).limit(n)


def _standardise_columns(trips: DataFrame, service: Service) -> DataFrame:
    renames = {service.pickup: "pickup_datetime", service.dropoff: "dropoff_datetime"}
    distance = (
        F.col(service.distance) if service.distance else F.lit(None).cast("double")
    )
    return trips.withColumnsRenamed(renames).withColumns(
        {"trip_distance": distance, "service": F.lit(service.name)}
    )
