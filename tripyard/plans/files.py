"""Plans that read, validate and export delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.jobs.quarantine import load_or_quarantine
from tripyard.operators.conform import union_all
from tripyard.operators.csv_checks import infer_column_types
from tripyard.plans import sql_parts as sql
from tripyard.plans.inputs import restore_landing
from tripyard.services import GREEN, YELLOW
from tripyard.session import run_in_parallel
from tripyard.sources.csv_files import export_csv, read_export, text_to_parquet
from tripyard.sources.deliveries import delivery_sizes, read_trips
from tripyard.sources.landing import restore_parquet_months
from tripyard.sources.tables import load_lines, load_table, table_path
from tripyard.workspace import Workspace


def lookup_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the zone lookup from CSV to Parquet as strings, preserving leading zeros in IDs such as ``007``."""
    workspace = Workspace(spark)
    csv_path = workspace.path("zone_lookup.csv")
    export_csv(load_table(spark, data_dir, "zone_lookup"), csv_path)
    return text_to_parquet(spark, csv_path, workspace.path("zone_lookup.parquet"))


LOOKUP_CSV_TO_PARQUET_SQL = "SELECT nullif(COLUMNS(*), '') FROM zone_lookup"


def export_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip for-hire trips through CSV, with and without a header, to show that both exports are lossless."""
    workspace = Workspace(spark)
    trips = load_table(spark, data_dir, "fhv_trips")

    def export_and_read(header: bool) -> DataFrame:
        path = workspace.path("with_header" if header else "without_header")
        export_csv(trips, path, header)
        return read_export(spark, path, dict(trips.dtypes), header).select(
            F.lit(header).alias("with_header"), "*"
        )

    return union_all(run_in_parallel(spark, export_and_read, [True, False]))


EXPORT_CSV_ROUND_TRIP_SQL = """
    SELECT unnest([true, false]) AS with_header, nullif(dispatching_base_num, '') AS dispatching_base_num,
           pickup_datetime, dropoff_datetime, pulocationid, dolocationid, nullif(sr_flag, '') AS sr_flag,
           nullif(affiliated_base_number, '') AS affiliated_base_number, dataset
    FROM fhv_trips
"""


def read_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count and total distance per green delivery in a directory of CSV, gzipped CSV and Parquet files."""
    landing = restore_landing(spark, data_dir, Workspace(spark), "green_tripdata_")
    restore_parquet_months(load_table(spark, data_dir, "green_trips"), landing)
    return delivery_sizes(spark, landing, GREEN.csv_schema)


READ_MIXED_FORMATS_SQL = f"""
    SELECT file_name, 'csv' AS file_format, count(line_no) AS n_rows, sum(trip_distance) AS total_distance
    FROM (SELECT DISTINCT file_name FROM csv_lines WHERE starts_with(file_name, 'green_tripdata_'))
    LEFT JOIN {sql.csv_rows("green_tripdata_", GREEN.csv_schema)} USING (file_name) GROUP BY ALL
    UNION ALL SELECT dataset || '.parquet', 'parquet', count(*), sum(trip_distance) FROM {sql.GREEN_ROWS} GROUP BY ALL
"""


def union_drifting_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and reissued green deliveries, reconciling their differing columns and numeric types."""
    trips = read_trips(
        spark, table_path(data_dir, "green_{trips,reissues}"), GREEN.csv_schema
    )
    return trips.select(*GREEN.schema, "airport_fee", "dataset")


UNION_DRIFTING_SCHEMAS_SQL = f"""
    SELECT * EXCLUDE (dataset), dataset FROM (FROM {sql.GREEN_ROWS} UNION ALL BY NAME FROM {sql.REISSUED_ROWS})
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred column types of each CSV month, to show why loads use explicit schemas."""
    return infer_column_types(load_table(spark, data_dir, "csv_lines"))


CSV_TYPE_INFERENCE_SQL = f"""
    WITH placed AS (
        SELECT file_name, dataset, line_no, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
        FROM {sql.csv_cells("")}
    ), fits AS (
        SELECT file_name, position,
               regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL AS is_integer,
               regexp_full_match(cell, {sql.DECIMAL_REGEX}) AS is_decimal,
               {sql.cell_value("cell", "timestamp_ntz")} IS NOT NULL AS is_time
        FROM placed WHERE line_no > 0 AND cell != ''
    )
    SELECT dataset, lower(cell) AS column_name,
           CASE WHEN bool_and(is_integer) THEN 'bigint' WHEN bool_and(is_decimal) THEN 'double'
                WHEN bool_and(is_time) THEN 'timestamp' ELSE 'string' END AS inferred_type,
           count(is_integer) AS n_values
    FROM (FROM placed WHERE line_no = 0) LEFT JOIN fits USING (file_name, position) GROUP BY 1, 2
"""


def csv_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow CSV lines quarantined by a strict load, with the reason and first invalid column of each."""
    lines = load_lines(spark, data_dir, "yellow_tripdata_")
    return load_or_quarantine(
        lines, YELLOW.csv_schema, Workspace(spark).path("checked")
    ).quarantined


_FIRST_BAD_CELL = " ".join(
    f"WHEN cells[{position}] != '' AND {sql.cell_value(f'cells[{position}]', dtype)} IS NULL THEN '{name}'"
    for position, (name, dtype) in enumerate(YELLOW.csv_schema.items(), start=1)
)
CSV_VALIDATE_QUARANTINE_SQL = f"""
    SELECT file_name, line_no, line_text,
           CASE WHEN len(cells) != 18 THEN 'cell_count' WHEN bad_column LIKE '%datetime' THEN 'bad_time'
                ELSE 'bad_number' END AS reason,
           bad_column
    FROM (
        SELECT *, CASE WHEN len(cells) != 18 THEN NULL {_FIRST_BAD_CELL} END AS bad_column
        FROM {sql.csv_cells("yellow_tripdata_")} WHERE line_no > 0 AND trim(line_text) != ''
    )
    WHERE len(cells) != 18 OR bad_column IS NOT NULL
"""
