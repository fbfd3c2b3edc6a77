"""Shared DuckDB fragments for the plans' ``*_SQL`` constants. They reimplement the logic independently of Spark."""

from __future__ import annotations

from collections.abc import Iterable

from tripyard.services import Schema

_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
_METER_COLUMNS = ("passenger_count", "trip_distance", "ratecodeid", *_CHARGE_COLUMNS)

# The columns that each table stores as doubles.
_DOUBLE_COLUMNS = {
    "yellow_trips": _METER_COLUMNS,
    "green_trips": (*_METER_COLUMNS, "ehail_fee", "payment_type", "trip_type"),
    "green_reissues": ("trip_distance", *_CHARGE_COLUMNS, "airport_fee"),
    "fhvhv_trips": (
        "trip_miles",
        "base_passenger_fare",
        "tolls",
        "bcf",
        "sales_tax",
        "congestion_surcharge",
        "airport_fee",
        "tips",
        "driver_pay",
    ),
}


def _without_nan(table: str) -> str:
    columns = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in _DOUBLE_COLUMNS[table]
    )
    return f"(SELECT * REPLACE ({columns}) FROM {table})"


YELLOW_ROWS = _without_nan("yellow_trips")
GREEN_ROWS = _without_nan("green_trips")
REISSUED_ROWS = _without_nan("green_reissues")
FHVHV_ROWS = _without_nan("fhvhv_trips")

CURRENT_GREEN_ROWS = f"""(
    SELECT * FROM {GREEN_ROWS} WHERE dataset NOT IN (SELECT dataset FROM green_reissues)
    UNION ALL BY NAME SELECT * EXCLUDE (airport_fee) FROM {REISSUED_ROWS}
)"""

ALL_TRIPS = f"""(
    SELECT 'yellow' AS service, dataset, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, pulocationid, dolocationid, trip_distance FROM {YELLOW_ROWS}
    UNION ALL SELECT 'green', dataset, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
           trip_distance FROM {GREEN_ROWS}
    UNION ALL SELECT 'fhv', dataset, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, NULL FROM fhv_trips
    UNION ALL SELECT 'fhvhv', dataset, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_miles
           FROM {FHVHV_ROWS}
)"""

ZONES = """(
    SELECT TRY_CAST(trim(locationid) AS BIGINT) AS id, zone_name FROM zone_lookup
    WHERE regexp_full_match(trim(locationid), '[+-]?[0-9]+')
)"""

ZONE_JOINS = f"LEFT JOIN {ZONES} pu ON pu.id = pulocationid LEFT JOIN {ZONES} dr ON dr.id = dolocationid"

DECIMAL_REGEX = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the number of whole seconds from ``start`` to ``end``."""
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def to_exact_integer(expr: str, dtype: str = "int") -> str:
    """Return SQL that casts ``expr`` to an integer, or to null if it is fractional or out of range."""
    return f"CASE WHEN {expr} = floor({expr}) THEN TRY_CAST({expr} AS {dtype}) END"


def declared_columns(schema: Schema) -> str:
    """Return a select list that downcasts the 32-bit integer columns of ``schema`` and leaves the rest unchanged."""
    return ", ".join(
        f"{to_exact_integer(name)} AS {name}" if dtype == "int" else name
        for name, dtype in schema.items()
    )


def revenue_report(relation: str, pickup_col: str, by: Iterable[str] = ()) -> str:
    """The monthly revenue report over the relation ``trips``."""
    sums = (
        f"sum({name}) AS revenue_monthly_{'fare' if name == 'fare_amount' else name}"
        for name in _CHARGE_COLUMNS
    )
    group_keys = (
        *by,
        "pulocationid AS revenue_zone",
        f"date_trunc('month', {pickup_col})::TIMESTAMP AS revenue_month",
    )
    return f"""
        SELECT {", ".join(group_keys)}, {", ".join(sums)},
               avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
        FROM {relation} GROUP BY ALL
    """


def csv_cells(prefix_regex: str) -> str:
    """Return SQL that splits archived CSV lines into ``cells``, for file names starting with ``prefix_regex``."""
    return f"""(
        SELECT *, regexp_extract(file_name, '^.*?[0-9]{{4}}-[0-9]{{2}}') AS dataset,
               [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
        FROM csv_lines WHERE regexp_matches(file_name, '^({prefix_regex})')
    )"""


def cell_value(cell: str, dtype: str) -> str:
    """Return SQL that parses the string ``cell`` as the Spark type ``dtype``."""
    if dtype == "string":
        return f"nullif({cell}, '')"
    if dtype == "timestamp_ntz":
        pattern = r"'\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'"
        return f"CASE WHEN regexp_full_match({cell}, {pattern}) THEN try_strptime({cell}, '%Y-%m-%d %H:%M:%S') END"
    double_expr = f"CASE WHEN regexp_full_match(trim({cell}), {DECIMAL_REGEX}) THEN TRY_CAST({cell} AS DOUBLE) END"
    return double_expr if dtype == "double" else to_exact_integer(double_expr, dtype)


def csv_rows(prefix_regex: str, schema: Schema) -> str:
    """Return SQL that casts the data rows of ``csv_cells`` to ``schema``.

    The result also includes ``file_name``, ``line_no`` and ``dataset``.
    """
    columns = (
        f"{cell_value(f'cells[{index}]', schema[name])} AS {name}"
        for index, name in enumerate(schema, 1)
    )
    return f"""(
        SELECT file_name, line_no, {", ".join(columns)}, dataset
        FROM {csv_cells(prefix_regex)} WHERE line_no > 0 AND trim(line_text) != ''
    )"""
