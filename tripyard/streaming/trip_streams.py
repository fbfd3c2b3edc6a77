"""Streaming trip jobs. They reuse the batch operators, so their results converge to those of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.names import dataset_month
from tripyard.functions.times import month_start_date
from tripyard.models.scoring import predict
from tripyard.models.store import ModelStore
from tripyard.models.tips import tip_features
from tripyard.operators.cleaning import cleaning_rule
from tripyard.operators.conform import without_nan
from tripyard.operators.counts import daily_counts, hourly_location_counts
from tripyard.operators.lookup import Lookup
from tripyard.operators.revenue import REPORT_KEYS, monthly_revenue
from tripyard.operators.zones import enrich_trips
from tripyard.services import Service
from tripyard.sources.lake import COMPRESSION, Lake
from tripyard.sources.warehouse import Layout, Table
from tripyard.streaming.sinks import (
    StreamRun,
    accumulate_batch_sums,
    append_rows,
    append_deduplicated,
    upsert_aggregates,
)


def clean_into_lake(trips: DataFrame, lake: Lake, run: StreamRun) -> StreamingQuery:
    """Append cleaned trips to their monthly partitions. The stream must be the only writer to ``lake``."""
    if lake.datasets() and not lake.is_fed_by_stream():
        raise ValueError(
            f"{lake.root} holds months from batch loads, which a stream's file log would hide"
        )
    valid_df = trips.filter(cleaning_rule(trips))
    return run.writer(valid_df).start(
        lake.root, "parquet", partitionBy="dataset", compression=COMPRESSION
    )


def append_enriched(
    trips: DataFrame, service: Service, zones: Lookup, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append every trip's dates, zone names and distance."""
    return append_rows(enrich_trips(trips, zones, service), table, run)


def append_new_trips(
    trips: DataFrame, service: Service, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append new trips, deduplicating across all source files."""
    return append_deduplicated(
        without_nan(trips.drop("dataset")),
        table,
        Layout(service.pickup, is_hashed=True),
        run,
    )


def append_predicted_tips(
    trips: DataFrame,
    service: Service,
    store: ModelStore,
    model_name: str,
    table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Append every trip's pickup time, features and predicted tip. The model is loaded once, at startup."""
    model = store.load(model_name)
    return append_rows(
        predict(tip_features(trips, service.pickup).drop(model.formula.label), model),
        table,
        run,
    )


def keep_daily_counts(
    trips: DataFrame, service: Service, table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain running trip counts per pickup day."""
    counts_df = daily_counts(trips, service.pickup)
    return upsert_aggregates(
        counts_df, ["pickup_day"], table, Layout.monthly_summary("pickup_day"), run
    )


def keep_monthly_revenue(
    trips: DataFrame, service: Service, table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain the monthly revenue report. A late-arriving trip updates its pickup month, however old that is."""
    report_df = monthly_revenue(trips, service.pickup)
    return upsert_aggregates(
        report_df, REPORT_KEYS, table, Layout.monthly_summary("revenue_month"), run
    )


def maintain_hourly_counts(
    trips: DataFrame,
    service: Service,
    table: Table,
    quarantine_table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Count on-time trips per hour and pickup location, and append all others to ``quarantine_table``.

    A trip is on time if its pickup month matches the month in its source file name. A file therefore cannot affect
    another month's counts, and a month's counts are final once its file has been processed.
    """
    is_on_time = F.coalesce(
        month_start_date(service.pickup) == dataset_month("dataset"), F.lit(False)
    )

    def split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return hourly_location_counts(
            batch_df.filter(is_on_time), service.pickup
        ), batch_df.filter(~is_on_time)

    keys = ["pickup_hour", "pulocationid"]
    layout = Layout.monthly_summary("pickup_hour")
    return accumulate_batch_sums(
        trips, split_batch, keys, (table, quarantine_table), layout, run
    )
