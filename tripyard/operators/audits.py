"""Data quality audits for missing values, misdated trips, duplicates, unmatched locations and reissued datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.datasets import count_rows_by_dataset, list_datasets
from tripyard.functions.casts import FLOAT_TYPES, INTEGER_TYPES
from tripyard.functions.names import dataset_name_for_date, dataset_month, dataset_index
from tripyard.functions.times import month_start_date
from tripyard.operators.cleaning import passes_fare_rule, passes_passenger_rule
from tripyard.operators.conform import union_with_schema_drift, without_nan
from tripyard.operators.lookup import Lookup
from tripyard.session import create_local_df


def trip_columns(trips: DataFrame) -> list[str]:
    """Return all column names except the ``dataset`` lineage column."""
    return [column for column in trips.columns if column != "dataset"]


def control_totals(
    trips: DataFrame, group_cols: Sequence[Column | str], count_name: str = "n_trips"
) -> DataFrame:
    """Compute the row count and total amount per group, used to reconcile a load with its source."""
    totals = F.count("*").alias(count_name), F.sum("total_amount").alias("total_amount")
    return without_nan(trips).groupBy(*group_cols).agg(*totals)


def column_totals(trips: DataFrame) -> DataFrame:
    """Return the type, row count, non-null count and sum per dataset and numeric column, to check load completeness."""
    numeric_types = {
        name: dtype
        for name, dtype in trips.dtypes
        if dtype in INTEGER_TYPES | FLOAT_TYPES
    }
    totals = (
        F.struct(
            F.lit(name.lower()).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_values"),
            F.sum(F.col(name).cast("double")).alias("total"),
        )
        for name, dtype in numeric_types.items()
    )
    totals_df = (
        without_nan(trips).groupBy("dataset").agg(F.array(*totals).alias("columns"))
    )
    return totals_df.select("dataset", F.inline("columns"))


def delivery_time_ranges(trips: DataFrame, pickup_col: str) -> DataFrame:
    """Return the row count and the earliest and latest pickup time per dataset."""
    return trips.groupBy("dataset").agg(
        F.count("*").alias("n_rows"),
        F.min(pickup_col).alias("first_pickup"),
        F.max(pickup_col).alias("last_pickup"),
    )


def missing_values(
    trips: DataFrame, filled_cols: Sequence[str] = ("passenger_count",)
) -> DataFrame:
    """Count null and NaN values per dataset and column, before and after a load fills ``filled_cols``."""
    columns = trip_columns(trips)
    non_null_counts = (F.count(column).alias(column) for column in columns)
    counts_df = (
        without_nan(trips)
        .groupBy("dataset")
        .agg(F.count("*").alias("n_rows"), *non_null_counts)
    )
    n_missing = F.col("n_rows") - F.col("n_known")
    return counts_df.unpivot(
        ["dataset", "n_rows"], columns, "column_name", "n_known"
    ).select(
        "dataset",
        "column_name",
        "n_rows",
        n_missing.alias("missing_before"),
        F.when(F.col("column_name").isin(*filled_cols), 0)
        .otherwise(n_missing)
        .alias("missing_after"),
    )


def cleaning_pass_counts(trips: DataFrame) -> DataFrame:
    """Count the trips in each dataset that pass the passenger rule, the fare rule and both."""
    return trips.groupBy("dataset").agg(
        F.count("*").alias("rows_in"),
        F.count_if(passes_passenger_rule()).alias("kept_by_passengers"),
        F.count_if(passes_fare_rule()).alias("kept_by_fare"),
        F.count_if(passes_passenger_rule() & passes_fare_rule()).alias("kept_by_both"),
    )


def out_of_month_counts(trips: DataFrame, pickup_col: str) -> DataFrame:
    """Count trips picked up before, during and after each dataset's month, and those with a null pickup time."""
    pickup_month = month_start_date(pickup_col)
    expected_month = dataset_month("dataset")
    return trips.groupBy("dataset").agg(
        F.count_if(pickup_month < expected_month).alias("n_before"),
        F.count_if(pickup_month == expected_month).alias("n_inside"),
        F.count_if(pickup_month > expected_month).alias("n_after"),
        F.count_if(F.isnull(pickup_col)).alias("n_undated"),
    )


def misfiled_trips(trips: DataFrame) -> DataFrame:
    """Count ``combine_services`` trips delivered in the wrong month's dataset, by actual and expected dataset."""
    counts_df = trips.groupBy(
        "service", "dataset", month_start_date("pickup_datetime").alias("month")
    ).count()
    delivery_month = dataset_month("dataset")
    months_late = (
        (F.year(delivery_month) - F.year("month")) * 12
        + F.month(delivery_month)
        - F.month("month")
    )
    return counts_df.select(
        "dataset",
        dataset_name_for_date(F.col("service"), F.col("month")).alias("home_dataset"),
        months_late.alias("months_late"),
        F.col("count").alias("n_trips"),
    ).filter(F.col("months_late") != 0)


def duplicate_trip_counts(trips: DataFrame) -> DataFrame:
    """Count each dataset's new trips, trips already seen in an earlier dataset, and duplicates within the dataset.

    Trips have no primary key, so identical rows count as the same trip. Each is shuffled once with a bitmask of the
    datasets that contain it, and only the few distinct bitmasks are then exploded.
    """
    row_counts = count_rows_by_dataset(trips)
    masks = (
        f"bit_or(IF(place DIV 64 = {word}, shiftleft(1L, place), 0))"
        for word in range(len(row_counts) // 64 + 1)
    )
    bitmask_counts_df = (
        without_nan(trips)
        .withColumn("place", dataset_index(row_counts))
        .groupBy(*trip_columns(trips))
        .agg(F.array(*map(F.expr, masks)).alias("bits"))
        .groupBy("bits")
        .count()
    )
    set_bits = F.expr(
        "filter(sequence(0, 64 * size(bits) - 1), place -> bit_get(bits[place DIV 64], place % 64) = 1)"
    )
    distinct_counts_df = (
        bitmask_counts_df.select(
            "count", F.posexplode(set_bits).alias("n_earlier", "place")
        )
        .groupBy("place")
        .agg(
            F.sum("count").alias("n_distinct"),
            F.expr("sum(IF(n_earlier = 0, count, 0)) AS n_new"),
        )
    )
    dataset_rows = [(i, *entry) for i, entry in enumerate(row_counts.items())]
    datasets_df = create_local_df(
        trips.sparkSession, dataset_rows, "place int, dataset string, n_rows bigint"
    )
    return datasets_df.join(distinct_counts_df, "place").selectExpr(
        "dataset",
        "n_rows",
        "n_new",
        "n_distinct - n_new AS n_seen_earlier",
        "n_rows - n_distinct AS n_extra_copies",
    )


def unmatched_locations(trips: DataFrame, zones: Lookup) -> DataFrame:
    """Count ``combine_services`` trips for each location ID that is missing from or duplicated in the zone lookup."""
    trip_ends = F.stack(
        F.lit(2), F.lit("pickup"), "pulocationid", F.lit("dropoff"), "dolocationid"
    )
    location_counts_df = (
        trips.select("service", trip_ends.alias("trip_end", "location_id"))
        .groupBy("service", "trip_end", "location_id")
        .agg(F.count("*").alias("n_trips"))
    )
    match_counts = Lookup(zones.rows.groupBy("location_id").count(), zones.is_small)
    return (
        match_counts.attach(location_counts_df, "location_id", "n_matches")
        .na.fill(0, ["n_matches"])
        .filter(F.col("n_matches") != 1)
        .select("service", "trip_end", "location_id", "n_matches", "n_trips")
    )


def reissue_differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows per reissued dataset, compared as multisets on the common columns."""
    cols = [
        column
        for column in old_df.columns
        if column.lower() in map(str.lower, new_df.columns)
    ]
    replaced_df = old_df.filter(F.col("dataset").isin(list_datasets(new_df)))
    union_df = union_with_schema_drift(
        [
            replaced_df.select(*cols, F.lit(False).alias("is_new")),
            new_df.select(*cols, F.lit(True).alias("is_new")),
        ]
    )
    counts_df = union_df.groupBy(*cols).agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    n_unchanged = F.least("old", "new")
    return counts_df.groupBy("dataset").agg(
        F.sum(n_unchanged).alias("n_unchanged"),
        F.sum(F.col("old") - n_unchanged).alias("n_removed"),
        F.sum(F.col("new") - n_unchanged).alias("n_added"),
    )
