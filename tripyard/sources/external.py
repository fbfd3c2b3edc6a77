"""External tables, which register files in the catalog in place. Dropping a table does not delete its files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from os.path import commonprefix

from tripyard.functions.casts import text_literal
from tripyard.operators.conform import conform, conform_sql, widest_schema
from tripyard.operators.spread import repartition_gzip_files
from tripyard.services import Schema
from tripyard.session import many_folders_settings
from tripyard.sources.csv_files import DIALECT, read_inferred, text_schema, with_origin
from tripyard.sources.deliveries import find_deliveries
from tripyard.sources.parquet_files import group_by_schema
from tripyard.sources.storage import Storage
from tripyard.sources.warehouse import BASE_TABLES_PROPERTY, Table


def define_parquet_table(table: Table, pattern: str) -> Table:
    """Create or replace a table over a Parquet file, directory or glob pattern, merging the schemas of all files.

    If column types conflict, create one base table per schema, ``<name>_<n>``, and a view that unions them using
    the widest schema. The view covers only the current files; recreate it when new files arrive.
    """
    spark = table.spark
    groups = group_by_schema(spark, find_deliveries(spark, pattern))
    _drop_existing(table)
    if len(groups) == 1:
        _create_table(table, table.name, groups[0].schema.toDDL(), "parquet", pattern)
        return table
    base_tables = {f"{table.name}_{i}": group for i, group in enumerate(groups, 1)}
    for name, group in base_tables.items():
        _create_table(
            table, name, group.schema.toDDL(), "parquet", _paths_to_glob(group.paths)
        )
    base_schemas = {name: group.columns for name, group in base_tables.items()}
    return _create_view(table, base_schemas, widest_schema(base_schemas.values()))


def define_csv_table(
    table: Table, source_dir: str, patterns: Sequence[str], schema: Schema | None = None
) -> Table:
    """Create or replace a table over the CSV files in ``source_dir`` that match any of ``patterns``.

    Without a ``schema``, column names come from the header and types are inferred. The result is a view over an
    all-string base table, ``<name>_text``, that applies the same casting rules as the load jobs.
    """
    spark = table.spark
    location = f"{source_dir}/{{{','.join(patterns)}}}"
    if schema is None:
        schema = {
            column.lower(): dtype
            for column, dtype in read_inferred(
                spark, [location], parse_times=True
            ).dtypes
        }
    _drop_existing(table)
    options = ", ".join(
        f"{key} {text_literal(value)}"
        for key, value in {"header": "true", **DIALECT}.items()
    )
    text_table = f"{table.name}_text"
    _create_table(
        table, text_table, text_schema(schema), f"csv OPTIONS ({options})", location
    )
    return _create_view(table, {text_table: dict.fromkeys(schema, "string")}, schema)


def read_csv_table_for_load(table: Table) -> DataFrame:
    """Read a table created by ``define_csv_table``, repartitioning large gzip files before casting."""
    return conform(
        repartition_gzip_files(with_origin(table.spark.table(f"{table.name}_text"))),
        table.columns(),
    )


def _create_table(
    table: Table, name: str, schema_ddl: str, source: str, pattern: str
) -> None:
    # The catalog would resolve a relative path against the database directory.
    location = text_literal(Storage(table.spark, pattern).qualified(pattern))
    with many_folders_settings(table.spark):
        table.spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING {source} LOCATION {location}"
        )


def _create_view(
    table: Table, base_tables: Mapping[str, Schema], schema: Schema
) -> Table:
    """Create ``table`` as a view that unions all ``base_tables``, cast to ``schema``."""
    selects = (
        f"SELECT {', '.join(conform_sql(columns, schema))} FROM {name}"
        for name, columns in base_tables.items()
    )
    with many_folders_settings(table.spark):
        table.spark.sql(
            f"CREATE VIEW {table.name} TBLPROPERTIES ('{BASE_TABLES_PROPERTY}' = '{' '.join(base_tables)}') "
            f"AS {' UNION ALL '.join(selects)}"
        )
    return table


def _drop_existing(table: Table) -> None:
    if (
        table.exists()
        and table.spark.catalog.getTable(table.name).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{table.name} owns its data, which replacing it with an external table would delete"
        )
    table.create_database()
    table.drop()


def _paths_to_glob(paths: Sequence[str]) -> str:
    """Build a glob pattern that matches exactly ``paths``."""
    base_dir = commonprefix(paths).rpartition("/")[0]
    return f"{base_dir}/{{{','.join(path[len(base_dir) + 1 :] for path in paths)}}}"
