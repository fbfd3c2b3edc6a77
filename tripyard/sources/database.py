"""JDBC access to relational databases. Executors read and write the rows; the driver only issues DDL.

Supports PostgreSQL and Apache Derby, both of which have transactional DDL.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.conform import union_all, without_nan
from tripyard.workspace import Workspace

log = logging.getLogger(__name__)

LOAD_ATTEMPTS = 3
SETTING_PREFIX = "spark.tripyard.jdbc."
ROW_NUMBER = "tripyard_row"

_ALL_ROWS_PREDICATE = "1 = 1"


@dataclass(frozen=True)
class Database:
    """A JDBC client for one database schema, with a configurable connection limit and batch size."""

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = "public"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 10_000

    def replace_table(self, df: DataFrame, table: str) -> int:
        """Atomically replace ``table`` with ``df``, converting NaN to null, and return the row count."""
        return self.replace_filtered(df, table, F.lit(True))[1]

    def replace_filtered(
        self, df: DataFrame, table: str, condition: Column
    ) -> tuple[int, int]:
        """Replace ``table`` with ``df`` filtered by ``condition`` and return the counts of rows read and written.

        Tasks commit independently, so rows are written to a staging table that then replaces the target in a single
        transaction. Column types follow the DataFrame's schema. An indexed ``ROW_NUMBER`` column is added to
        partition reads and is dropped from their results.
        """
        self._require_exact_times(df)
        staging = f"loading_{uuid.uuid4().hex}"
        self._create_schema()
        try:
            counts = self._stage(without_nan(df), condition, staging)
            with self._transaction() as connection:
                index = f"{_quote_identifier(f'{staging}_index')} ON {self._qualified(staging)} ({_quote_identifier(ROW_NUMBER)})"
                _execute(connection, f"CREATE INDEX {index}")
                self._drop_table(connection, table)
                _execute(connection, self._rename_sql(staging, table))
            return counts
        finally:
            with self._transaction() as connection:
                self._drop_table(connection, staging)

    def read_table(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read ``table`` using up to ``max_connections`` connections, partitioned evenly by row number.

        Tables loaded by other tools have no row number column. They are read over a single connection unless
        ``split_on`` specifies a timestamp column to partition by.
        """
        return self._read(self._qualified(table), self._slices(table, split_on)).drop(
            ROW_NUMBER
        )

    def aggregate_slices(
        self, table: str, select_list: str, group_by: str, split_on: str | None = None
    ) -> DataFrame:
        """Push down ``select_list`` grouped by ``group_by`` to the database, once per read partition of ``table``.

        Only partial aggregates are transferred, one row per group and partition. The caller must merge them.
        """
        return union_all(
            self.query(
                f"SELECT {select_list} FROM {self._qualified(table)} WHERE {predicate} GROUP BY {group_by}"
            )
            for predicate in self._slices(table, split_on)
        )

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database and read the result over a single connection."""
        return self._read(f"({sql}) answer")

    def _read(self, source: str, predicates: Sequence[str] | None = None) -> DataFrame:
        options = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.batch_size),
        }
        if self._is_derby():
            # Derby stores strings as CLOBs, which do not support comparisons.
            options["pushDownPredicate"] = "false"
        df = self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options
        )
        self._require_exact_times(df)
        return df

    def _slices(self, table: str, split_on: str | None) -> list[str]:
        """Return predicates for roughly equal read partitions. Every row matches exactly one predicate.

        Spark would split a timestamp range into equal intervals, so a few outlier dates would skew nearly all rows
        into one partition. Timestamp bounds are therefore derived from daily row counts computed in the database.
        """
        source = self._qualified(table)
        if ROW_NUMBER in self._read(source).columns:
            row_number_col = _quote_identifier(ROW_NUMBER)
            upper_bound = 1 + (
                self.query(
                    f'SELECT MAX({row_number_col}) AS "last" FROM {source}'
                ).first()[0]
                or 0
            )
            bounds = sorted(
                {
                    upper_bound * i // self.max_connections
                    for i in range(1, self.max_connections)
                }
            )
            return _range_predicates(row_number_col, list(map(str, bounds)))
        if split_on is None:
            return [_ALL_ROWS_PREDICATE]
        column = _quote_identifier(split_on)
        day_expr = f"CAST({column} AS DATE)"
        daily_counts = self.query(
            f'SELECT {day_expr} AS "day", COUNT(*) AS "n" FROM {source} GROUP BY {day_expr}'
        )
        time_bounds = compute_partition_bounds(
            dict(daily_counts.collect()), self.max_connections
        )
        first, *rest = _range_predicates(
            column, [f"CAST('{bound}' AS TIMESTAMP)" for bound in time_bounds]
        )
        return [f"({column} IS NULL OR {first})", *rest]

    def _require_exact_times(self, df: DataFrame) -> None:
        tz_class = self.spark._jvm.java.util.TimeZone
        has_timestamps = any(dtype == "timestamp_ntz" for _, dtype in df.dtypes)
        if (
            self._is_derby()
            and has_timestamps
            and not tz_class.getDefault().hasSameRules(tz_class.getTimeZone("UTC"))
        ):
            raise RuntimeError(
                "Derby would shift times by the JVM's time zone; start Spark with TZ=UTC"
            )

    def _stage(self, df: DataFrame, condition: Column, staging: str) -> tuple[int, int]:
        """Load the staging table and verify its row count, since a task retried after committing inserts duplicates."""
        options = {**self.properties, "batchsize": str(self.batch_size)}
        # Interleave row numbers across tasks to mirror the insert order, so each range is clustered on disk.
        row_number = (
            F.monotonically_increasing_id() % (1 << 33) * self.max_connections
            + F.spark_partition_id()
        )
        for _ in range(LOAD_ATTEMPTS):
            counts = Observation()
            partitioned_df = df.repartition(self.max_connections)
            observed_df = partitioned_df.observe(
                counts, F.count("*").alias("read"), F.count_if(condition).alias("sent")
            )
            numbered_df = observed_df.filter(condition).withColumn(
                ROW_NUMBER, row_number
            )
            numbered_df.write.jdbc(
                self.url, self._qualified(staging), "overwrite", options
            )
            stored_count = self._count(staging)
            if stored_count == counts.get["sent"]:
                return counts.get["read"], stored_count
            log.warning(
                "%d rows were sent but %d were stored; loading again",
                counts.get["sent"],
                stored_count,
            )
        raise RuntimeError(
            f"no load in {LOAD_ATTEMPTS} attempts stored each row exactly once"
        )

    def _count(self, table: str) -> int:
        return self.query(
            f'SELECT COUNT(*) AS "n" FROM {self._qualified(table)}'
        ).first()[0]

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _create_schema(self) -> None:
        with self._transaction() as connection:
            if self.schema not in _column_values(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            ):
                _execute(connection, f"CREATE SCHEMA {_quote_identifier(self.schema)}")

    def _drop_schema(self) -> None:
        """Drop the schema and all its tables. Use only on a schema created for a workspace."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            if self.schema in _column_values(metadata.getSchemas(), "TABLE_SCHEM"):
                table_types = self.spark.sparkContext._gateway.new_array(
                    self.spark._jvm.java.lang.String, 1
                )
                table_types[0] = "TABLE"
                for table in _column_values(
                    metadata.getTables(None, self.schema, "%", table_types),
                    "TABLE_NAME",
                ):
                    _execute(connection, f"DROP TABLE {self._qualified(table)}")
                _execute(
                    connection, f"DROP SCHEMA {_quote_identifier(self.schema)} RESTRICT"
                )

    def _drop_table(self, connection: Any, table: str) -> None:
        if table in _column_values(
            connection.getMetaData().getTables(None, self.schema, table, None),
            "TABLE_NAME",
        ):
            _execute(connection, f"DROP TABLE {self._qualified(table)}")

    def _rename_sql(self, old_name: str, new_name: str) -> str:
        if self._is_derby():
            return f"RENAME TABLE {self._qualified(old_name)} TO {_quote_identifier(new_name)}"
        return f"ALTER TABLE {self._qualified(old_name)} RENAME TO {_quote_identifier(new_name)}"

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(table)}"

    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


def workspace_database(spark: SparkSession, workspace: Workspace) -> Database:
    """A schema of the workspace's own, in the database named by ``spark.tripyard.jdbc.url``, ``.user``, ``.password``.

    The schema is dropped when the workspace ends. A single-process session may leave the settings unset and gets an
    embedded Derby database, which no other process sees.
    """
    settings = {
        key: spark.conf.get(SETTING_PREFIX + key, None)
        for key in ("url", "user", "password")
    }
    properties = {key: value for key, value in settings.items() if value}
    if "url" in properties:
        database = Database(spark, properties.pop("url"), workspace.name, properties)
        workspace.at_end(database._drop_schema)
        return database
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    uri = urlparse(workspace.path("database"))
    location = uri.path if uri.scheme == "file" else f"memory:{workspace.name}"
    if uri.scheme == "file":
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{location}.log"
        )
    return Database(spark, f"jdbc:derby:{location};create=true", workspace.name)


def compute_partition_bounds(
    rows_per_day: Mapping[date | None, int], n_partitions: int
) -> list[datetime]:
    """Return timestamp bounds for at most ``n_partitions`` equal partitions. Null dates count toward the first.

    Rows are assumed to be uniformly distributed within a day, so a high-volume day can also be split.
    """
    partition_size = sum(rows_per_day.values()) / n_partitions
    rows_seen = rows_per_day.get(None, 0)
    bounds = []
    for day, n_rows in sorted(entry for entry in rows_per_day.items() if entry[0]):
        while (
            len(bounds) + 1 < n_partitions
            and (target := (len(bounds) + 1) * partition_size) < rows_seen + n_rows
        ):
            bounds.append(
                datetime.combine(day, time())
                + timedelta(days=max(target - rows_seen, 0) / n_rows)
            )
        rows_seen += n_rows
    return sorted({bound.replace(microsecond=0) for bound in bounds})


def _range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build non-overlapping range predicates that cover all non-null values."""
    if not bounds:
        return [_ALL_ROWS_PREDICATE]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [f"{column} < {bounds[0]}", *inner_ranges, f"{column} >= {bounds[-1]}"]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _execute(connection: Any, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)


def _column_values(result_set: Any, column: str) -> set[str]:
    values = set()
    with closing(result_set):
        while result_set.next():
            values.add(result_set.getString(column))
    return values
