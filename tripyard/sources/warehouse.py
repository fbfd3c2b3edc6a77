"""Warehouse tables in the Spark catalog: unpartitioned, or partitioned by day or month with optional clustering.

Spark partitions by stored columns and not by expressions, so a partitioned table has one extra date column.
The table properties record its source column. The read methods hide it, and translate time filters into
partition filters to enable partition pruning.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.casts import to_ddl, quoted, text_literal
from tripyard.functions.hashes import row_hash
from tripyard.functions.times import between_timestamps, month_start_date, between_dates
from tripyard.operators.conform import conform, union_with_schema_drift, widest_schema
from tripyard.operators.spread import repartition_by_row_count, rebalance_by_key
from tripyard.services import Schema
from tripyard.session import create_local_df, many_folders_settings, scoped_settings

Period = date | None
"""A partition value: the first day of the period, or ``None`` for rows with a null time column."""

LAYOUT_PROPERTY = "tripyard.layout"

BASE_TABLES_PROPERTY = "tripyard.base_tables"
"""Property of a typed view over external files, holding the space-separated names of its underlying tables."""

ROW_HASH = "row_hash"
BATCH_COLUMN = "stream_batch"


@dataclass(frozen=True)
class Layout:
    """Partition spec: one partition per day or month of ``time_column``, with rows sorted by ``cluster_by``.

    ``is_summary`` marks an aggregate table. Its partitions are always small, so writes skip the skew check.
    ``is_hashed`` stores each row's ``row_hash`` in a hidden column for row lookups.
    """

    time_column: str
    grain: Literal["day", "month"] = "day"
    cluster_by: tuple[str, ...] = ()
    is_summary: bool = False
    is_hashed: bool = False

    @classmethod
    def monthly_summary(cls, time_column: str) -> Layout:
        """Return the layout for a report table partitioned by month."""
        return cls(time_column, "month", is_summary=True)

    @property
    def column(self) -> str:
        """The name of the stored partition column."""
        return f"partition_{self.grain}"

    @property
    def hidden(self) -> tuple[str, ...]:
        """The stored columns that are hidden from readers."""
        return (self.column, ROW_HASH) if self.is_hashed else (self.column,)

    def period(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return (
            F.to_date(self.time_column)
            if self.grain == "day"
            else month_start_date(self.time_column)
        )

    def periods_in(self, df: DataFrame) -> dict[Period, int]:
        """Collect the row count per partition value in ``df``. The result has at most one entry per calendar day."""
        return dict(df.groupBy(self.period()).count().collect())

    def among(self, periods: Collection[Period]) -> Column:
        """Build a partition filter matching ``periods``."""
        predicates = [f"{self.column} IS NULL"] if None in periods else []
        if date_literals := [_period_literal(period) for period in periods if period]:
            predicates.append(f"{self.column} IN ({', '.join(date_literals)})")
        return F.expr(" OR ".join(predicates) or "FALSE")

    def to_json(self) -> str:
        """Serialize this layout to JSON for storage in a table property."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, layout_json: str) -> Layout:
        """Deserialize a layout produced by ``to_json``."""
        fields = json.loads(layout_json)
        return cls(**{**fields, "cluster_by": tuple(fields["cluster_by"])})


def catalog_name(name: str) -> str:
    """A name that the catalog accepts, so ``trips.green_tripdata_2019-01`` ends in ``2019_01``."""
    return re.sub(r"[^A-Za-z0-9_.]", "_", name)


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. Without a ``location``, it uses the session's warehouse directory."""
    location_clause = f" LOCATION {text_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog_name(name)}{location_clause}")


def describe_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the 1-based position, name and data type of every column in ``tables``. No rows are read."""
    columns = [
        (table, position, name, dtype)
        for table, df in tables.items()
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return create_local_df(
        spark,
        columns,
        "table_name string, column_no int, column_name string, data_type string",
    )


class Table:
    """A catalog table identified by its qualified name. The table need not exist yet."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = catalog_name(name)

    @property
    def short_name(self) -> str:
        """The table name without its database qualifier."""
        return self.name.rpartition(".")[2]

    def exists(self) -> bool:
        """Return whether the catalog has a table or view with this name."""
        return self.spark.catalog.tableExists(self.name)

    def layout(self) -> Layout | None:
        """Return the layout the table was created with, or ``None`` for an unpartitioned or external table."""
        layout_json = self._properties().get(LAYOUT_PROPERTY)
        return Layout.from_json(layout_json) if layout_json else None

    def partitioned_layout(self) -> Layout:
        """Return the layout, raising ``ValueError`` if the table is not partitioned by time."""
        layout = self.layout()
        if layout is None:
            raise ValueError(f"{self.name} is not partitioned by time")
        return layout

    def columns(self) -> Schema:
        """Return the visible columns and their data types, without listing any files."""
        layout = self.layout()
        return dict(
            self.spark.table(self.name).drop(*(layout.hidden if layout else ())).dtypes
        )

    def location(self) -> str:
        """Return the table's storage location."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )["location"]

    def read(self) -> DataFrame:
        """Read all rows, excluding hidden columns."""
        return self._read_partitions(self.layout(), F.lit(True))

    def read_dates(self, time_column: str, start: date, end: date) -> DataFrame:
        """Read the rows dated ``start`` to ``end``, including the whole end date."""
        return self.read_around(time_column, start, end).filter(
            between_dates(time_column, start, end)
        )

    def read_instants(
        self, time_column: str, start: datetime, end: datetime
    ) -> DataFrame:
        """Read the rows with timestamps between ``start`` and ``end``, inclusive."""
        return self.read_around(time_column, start.date(), end.date()).filter(
            between_timestamps(time_column, start, end)
        )

    def read_around(self, time_column: str, start: date, end: date) -> DataFrame:
        """Read the partitions overlapping ``start`` to ``end``, or all rows if not partitioned by ``time_column``."""
        layout = self.layout()
        if layout is None or layout.time_column.lower() != time_column.lower():
            return self._read_partitions(layout, F.lit(True))
        lower_bound = start if layout.grain == "day" else start.replace(day=1)
        return self._read_partitions(
            layout, F.col(layout.column).between(F.lit(lower_bound), F.lit(end))
        )

    def read_periods(self, periods: Collection[Period]) -> DataFrame:
        """Read the given partitions."""
        layout = self.partitioned_layout()
        return self._read_partitions(layout, layout.among(periods))

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` maps to."""
        return self.read_periods(self.partitioned_layout().periods_in(df))

    def hashes_alongside(
        self, df: DataFrame, periods: Collection[Period] | None = None
    ) -> DataFrame:
        """Return the ``row_hash`` of each row of ``read_alongside``. For a hashed table, only that column is read.

        Pass the ``periods`` of ``df``, if known, to avoid an extra pass over it.
        """
        layout = self.partitioned_layout()
        existing_df = self._partitions(
            layout.among(layout.periods_in(df) if periods is None else periods)
        )
        return existing_df.select(
            ROW_HASH if layout.is_hashed else row_hash(self.columns()).alias(ROW_HASH)
        )

    def define_range_function(self) -> str:
        """Expose ``read_dates`` as the temporary SQL function ``<short_name>_between(first, last)``; return its name.

        A plain ``WHERE`` on the time column scans every partition, since Spark cannot infer a partition filter from it.
        """
        layout = self.partitioned_layout()
        name = f"{self.short_name}_between"
        lower_bound = (
            "first_day" if layout.grain == "day" else "trunc(first_day, 'month')"
        )
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(first_day DATE, last_day DATE) RETURNS TABLE "
            f"RETURN SELECT {', '.join(map(quoted, self.columns()))} FROM {self.name} "
            f"WHERE {layout.column} BETWEEN {lower_bound} AND last_day "
            f"AND to_date({quoted(layout.time_column)}) BETWEEN first_day AND last_day"
        )
        return name

    def file_sizes(self) -> DataFrame:
        """Return ``period``, ``file_path`` and ``n_rows`` for every data file."""
        period = F.col(self.partitioned_layout().column).alias("period")
        files_df = self._partitions(F.lit(True)).select(period, "_metadata.file_path")
        return files_df.groupBy("period", "file_path").agg(F.count("*").alias("n_rows"))

    def partition_sizes(self) -> DataFrame:
        """Return ``table_name``, ``partition_id`` (``yyyyMMdd``, null if undated) and ``total_rows``, largest first."""
        partition_column = self.partitioned_layout().column
        return (
            self._partitions(F.lit(True))
            .groupBy(partition_column)
            .count()
            .select(
                F.lit(self.short_name).alias("table_name"),
                F.replace(F.col(partition_column).cast("string"), F.lit("-")).alias(
                    "partition_id"
                ),
                F.col("count").alias("total_rows"),
            )
            .orderBy(F.desc("total_rows"))
        )

    def create(self, df: DataFrame, layout: Layout | None = None) -> Table:
        """Write ``df`` as a new managed table. Fails if the table already exists."""
        self.create_database()
        writer = _apply_layout(df, layout).writeTo(self.name).using("parquet")
        if layout:
            # Set the overwrite mode as a table option so that other threads in the session cannot change it.
            writer = (
                writer.partitionedBy(F.col(layout.column))
                .tableProperty(LAYOUT_PROPERTY, layout.to_json())
                .option("partitionOverwriteMode", "dynamic")
            )
        with many_folders_settings(df.sparkSession):
            writer.create()
        return self

    def replace(self, df: DataFrame, layout: Layout | None = None) -> Table:
        """Create or replace the table. The old version is kept until the new one is fully written."""
        if not self.exists():
            return self.create(df, layout)
        staging_table = Table(self.spark, f"{self.name}_{uuid.uuid4().hex[:8]}").create(
            df, layout
        )
        self.drop()
        self.spark.sql(f"ALTER TABLE {staging_table.name} RENAME TO {self.name}")
        if layout:
            # Spark's built-in catalog moves the files but keeps the old partition locations.
            self.sync_partitions()
        return self

    def append(
        self,
        df: DataFrame,
        layout: Layout | None = None,
        distinct_sizes: Mapping[Period, int] | None = None,
    ) -> Table:
        """Append ``df`` by column name. ``layout`` is used only if the table has to be created.

        Columns that the table lacks, or that need a wider type, are rejected. If the rows are distinct and
        ``distinct_sizes`` gives an upper bound on the row count per partition, they are written in a single pass.
        """
        if not self.exists():
            return self.create(df, layout)
        self._insert(
            _apply_layout(df, self.layout(), distinct_sizes=distinct_sizes),
            overwrite=False,
        )
        return self

    def append_widening(self, df: DataFrame, layout: Layout | None = None) -> Table:
        """Append ``df`` with schema evolution. Columns missing from either side are filled with nulls.

        Adding a column is a metadata-only change. Widening a type rewrites the table, since one scan cannot read a
        column that is stored as integers in some files and as doubles in others.
        """
        if not self.exists():
            return self.create(df, layout)
        table_schema = widest_schema([self.columns()])
        merged_schema = widest_schema([table_schema, dict(df.dtypes)])
        if any(merged_schema[name] != dtype for name, dtype in table_schema.items()):
            return self.replace(
                union_with_schema_drift([self.read(), df]), self.layout()
            )
        if new_columns := {
            name: dtype
            for name, dtype in merged_schema.items()
            if name not in table_schema
        }:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(new_columns)})"
            )
        return self.append(conform(df, merged_schema))

    def replace_batch(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite the partition for one micro-batch with ``df``, so that replaying the batch is idempotent."""
        batch_df = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        if not self.exists():
            self.create_database()
            writer = (
                create_local_df(self.spark, [], to_ddl(dict(batch_df.dtypes)))
                .writeTo(self.name)
                .using("parquet")
            )
            writer.partitionedBy(F.col(BATCH_COLUMN)).option(
                "partitionOverwriteMode", "dynamic"
            ).create()
        self._insert(batch_df, overwrite=True)

    def repack_periods(self, scan_df: DataFrame, rows_per_file: int) -> None:
        """Compact each partition into files of ``rows_per_file`` rows, plus one file for the remainder.

        ``scan_df`` must be a scan of Parquet files sorted by partition.
        """
        layout = self.partitioned_layout()
        repartitioned_df = repartition_by_row_count(
            _with_hidden_columns(scan_df, layout), layout.column, rows_per_file
        )
        sorted_df = repartitioned_df.sortWithinPartitions(
            layout.column, *layout.cluster_by
        )
        with scoped_settings(
            scan_df.sparkSession, {"spark.sql.files.maxRecordsPerFile": rows_per_file}
        ):
            self._insert(sorted_df, overwrite=True)

    def replace_periods(self, df: DataFrame, periods: Collection[Period] = ()) -> None:
        """Overwrite the partitions that ``df`` maps to, and drop any of ``periods`` that receive no rows.

        All other partitions are left untouched. ``df`` may be read from this same table.
        """
        layout = self.partitioned_layout()
        observation = Observation()
        self._insert(_apply_layout(df, layout, observation), overwrite=True)
        written_periods = {
            date.fromisoformat(value) if value else None
            for value in observation.get["periods"]
        }
        if to_drop := set(periods) - written_periods:
            partitions = ", ".join(
                f"PARTITION ({layout.column} = {_period_literal(period)})"
                for period in to_drop
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partitions}")

    def sync_partitions(self) -> None:
        """Sync the catalog's partition metadata with the partition directories in storage."""
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def drop(self) -> None:
        """Drop the table if it exists. An external table's files are not deleted."""
        if not self.exists():
            return
        base_tables = self._base_tables()
        if self.name not in base_tables:
            self.spark.sql(f"DROP VIEW {self.name}")
        for table in base_tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def create_database(self) -> None:
        """Create the database in the table's qualified name if it does not exist."""
        if database := self.name.rpartition(".")[0]:
            create_database(self.spark, database)

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _base_tables(self) -> list[str]:
        return self._properties().get(BASE_TABLES_PROPERTY, self.name).split()

    def _read_partitions(
        self, layout: Layout | None, partition_filter: Column
    ) -> DataFrame:
        return (
            self._partitions(partition_filter).drop(*layout.hidden)
            if layout
            else self._unpartitioned()
        )

    def _unpartitioned(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions and streams are visible."""
        for table in self._base_tables():
            self.spark.catalog.refreshTable(table)
        return self.spark.table(self.name)

    def _partitions(self, partition_filter: Column) -> DataFrame:
        """Refresh the table and read the matching partitions, including hidden columns."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name).filter(partition_filter)
        with many_folders_settings(self.spark):
            # Spark caches the file listing when it first plans a scan, so force planning here. No data is read.
            df.rdd.getNumPartitions()
        return df

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        table_schema = {
            name.lower(): dtype for name, dtype in self.spark.table(self.name).dtypes
        }
        merged_schema = widest_schema([table_schema, dict(df.dtypes)])
        if extra_columns := merged_schema.keys() - table_schema.keys():
            raise ValueError(f"{self.name} has no columns {sorted(extra_columns)}")
        if wider_types := {
            name: dtype
            for name, dtype in merged_schema.items()
            if dtype != table_schema[name]
        }:
            raise ValueError(
                f"{self.name} would cut values; it needs the wider types {wider_types}"
            )
        with many_folders_settings(df.sparkSession):
            df.select(*map(quoted, table_schema)).write.insertInto(self.name, overwrite)


def _apply_layout(
    df: DataFrame,
    layout: Layout | None,
    observation: Observation | None = None,
    distinct_sizes: Mapping[Period, int] | None = None,
) -> DataFrame:
    """Add the hidden columns, rebalance by partition and sort. ``observation`` records the ``periods`` written.

    Sorting lets readers use Parquet min/max statistics to skip pages and row groups.
    """
    if layout is None:
        return df
    keyed_df = _with_hidden_columns(df, layout)
    if layout.is_summary:
        rebalanced_df = keyed_df.hint("rebalance", layout.column)
    elif distinct_sizes is None:
        rebalanced_df = rebalance_by_key(keyed_df, layout.column)
    else:
        sizes = {
            period.isoformat() if period else None: size
            for period, size in distinct_sizes.items()
        }
        rebalanced_df = rebalance_by_key(keyed_df, layout.column, distinct_sizes=sizes)
    if observation:
        # Cast to string: observed dates pass through Java's legacy calendar, which shifts dates before 1583.
        period = F.coalesce(F.col(layout.column).cast("string"), F.lit(""))
        rebalanced_df = rebalanced_df.observe(
            observation, F.collect_set(period).alias("periods")
        )
    return rebalanced_df.sortWithinPartitions(layout.column, *layout.cluster_by)


def _with_hidden_columns(df: DataFrame, layout: Layout) -> DataFrame:
    hashed_df = (
        df.withColumn(ROW_HASH, row_hash(dict(df.dtypes))) if layout.is_hashed else df
    )
    return hashed_df.withColumn(layout.column, layout.period())


def _period_literal(period: Period) -> str:
    return f"DATE '{period.isoformat()}'" if period else "NULL"
