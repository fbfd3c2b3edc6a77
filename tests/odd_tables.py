"""Generate a small test dataset made up mostly of edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripyard.services import (
    FHV_SCHEMA,
    FHVHV_SCHEMA,
    GREEN_SCHEMA,
    SERVICES,
    YELLOW_SCHEMA,
    Schema,
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Boundaries of the plans' date ranges, times skipped or repeated by daylight saving, and outlier timestamps.
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 900_000),
    datetime(2019, 1, 1),
    datetime(2019, 1, 1, 0, 0, 0, 900_000),
    datetime(2019, 1, 15, 23, 59, 59, 999_999),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 3, 31),
    datetime(2019, 3, 31, 0, 0, 0, 1),
    datetime(2019, 6, 30, 23, 59, 59),
    datetime(2019, 7, 1),
    datetime(2019, 11, 3, 1, 30),
    datetime(2020, 12, 31, 23, 0, 1, 100_000),
    datetime(2021, 5, 31, 23, 59, 59),
    datetime(2021, 6, 15, 8, 45),
    datetime(2036, 2, 7, 6, 28, 16),
]
TEXTS = [
    None,
    "",
    " ",
    "N",
    "B00987",
    "b00987",
    "B02279",
    "B02060 ",
    'Ünï "Cars", Ltd\\',
    "#1",
    "two\nlines",
    "NULL",
]
DOUBLES = [None, math.nan, 0.0, -0.0, 1.0, 2.0, 3.0, 2.5, -4.25, 17.75, 60.5]
INTEGERS = [None, -3, 0, 1, 1, 2, 7, 7, 8, 9, 10, 999]

NUMBER_CELLS = [
    "",
    "0",
    "0.0",
    "1",
    "1.0",
    "2",
    "7",
    " 7 ",
    '"8"',
    "+9",
    "1e1",
    "2.5",
    "-.5",
    "3000000000",
]
INVALID_NUMBERS = ["NaN", "N/A", "12..5", '"1,204.50"', "5d", "inf", "0x1p3", " "]
TIME_CELLS = [
    "",
    "2019-03-10 02:30:00",
    "2021-06-15 00:00:00",
    "2021-06-15 23:59:59",
    '"2021-06-16 00:00:00"',
]
INVALID_TIMES = [
    "2019-02-30 10:15:00",
    "0000-00-00 00:00:00",
    "########",
    "2019-01-01",
    " 2019-01-01 10:00:00",
    "2019",
]
LONG_CELL = '"' + 'long, ""text"" ' * 400 + '"'
TEXT_CELLS = [
    "",
    '""',
    "N",
    " padded ",
    '"a, ""quoted"" one"',
    "back\\slash",
    "Ünï",
    LONG_CELL,
]

ZONES = [
    ("007", "Astoria"),
    ("1", "astoria"),
    (" 2 ", 'Île, "Old" '),
    ("8", "Twice"),
    ("8", "Twice"),
    ("9", "North"),
    ("9", None),
    ("10", "North"),
    ("-3", ""),
    ("0.0", "Not an integer"),
    ("n/a", "Unassigned"),
    (None, "Without an id"),
]

MONTHS = {
    "yellow": ["2019-01", "2019-02", "2019-03", "2020-12", "2021-01"],
    "green": ["2019-01", "2019-04", "2020-01", "2021-02"],
    "fhv": ["2019-01", "2019-03"],
    "fhvhv": ["2021-05", "2021-06"],
}


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all seven test tables to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    drifted_types = {
        "passenger_count": "bigint",
        "ratecodeid": "int",
        "payment_type": "int",
        "trip_type": "int",
    }
    green_schema = _to_storage_schema(GREEN_SCHEMA, *drifted_types)
    reissue_schema = {**green_schema, **drifted_types, "airport_fee": "double"}
    del reissue_schema["ehail_fee"]

    yellow_schema = _to_storage_schema(YELLOW_SCHEMA, "passenger_count", "ratecodeid")
    reissue_rows = _trips(
        rng, reissue_schema, "green", ["2019-04", "2020-01", "2021-04"], TIMES[:8]
    )
    _write_table(
        output_dir,
        "yellow_trips",
        yellow_schema,
        _trips(rng, yellow_schema, "yellow", MONTHS["yellow"], TIMES),
    )
    _write_table(
        output_dir,
        "green_trips",
        green_schema,
        _trips(rng, green_schema, "green", MONTHS["green"], TIMES)
        + reissue_rows[:60:2],
    )
    _write_table(output_dir, "green_reissues", reissue_schema, reissue_rows)
    _write_table(
        output_dir,
        "fhv_trips",
        FHV_SCHEMA,
        _trips(rng, FHV_SCHEMA, "fhv", MONTHS["fhv"], TIMES),
    )
    _write_table(
        output_dir,
        "fhvhv_trips",
        FHVHV_SCHEMA,
        _trips(rng, FHVHV_SCHEMA, "fhvhv", MONTHS["fhvhv"], TIMES),
    )

    zones = [
        {
            "locationid": location_id,
            "borough": "B",
            "zone_name": name,
            "service_zone": "Core",
        }
        for location_id, name in ZONES
    ]
    pq.write_table(
        pa.Table.from_pylist([*zones, {}]), output_dir / "zone_lookup.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(_generate_csv_lines(rng)), output_dir / "csv_lines.parquet"
    )


def _to_storage_schema(declared_schema: Schema, *double_columns: str) -> Schema:
    return {
        name: "double" if name in double_columns else dtype.replace("int", "bigint")
        for name, dtype in declared_schema.items()
    }


def _trips(
    rng: random.Random,
    schema: Schema,
    service: str,
    months: list[str],
    timestamps: list,
) -> list[dict]:
    """Generate random trips, with some duplicated into the last month and one row making up a third of the total."""
    values_by_type = {
        "int": INTEGERS,
        "bigint": INTEGERS,
        "double": DOUBLES,
        "string": TEXTS,
        "timestamp_ntz": timestamps,
    }
    rows = [
        {
            **{
                name: rng.choice(values_by_type[dtype])
                for name, dtype in schema.items()
            },
            "dataset": f"{service}_tripdata_{month}",
        }
        for month in months
        for _ in range(70)
    ]
    rows[1] |= {"vendorid": 2**31, "fare_amount": 8.5, "tip_amount": 1.5}
    rows += [{**row, "dataset": rows[-1]["dataset"]} for row in rows[:10]]
    return rows + [rows[1]] * (len(rows) // 2)


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    lines_by_file = {}
    for service, months in MONTHS.items():
        schema = SERVICES[service].csv_schema
        header = ",".join(schema)
        for month in months:
            dataset = f"{service}_tripdata_{month}"
            lines_by_file[f"{dataset}_000.csv.gz"] = [
                header,
                *(_generate_csv_line(rng, schema) for _ in range(25)),
            ]
        lines_by_file[f"{dataset}_001.csv"] = [
            header.upper(),
            "",
            *[_generate_csv_line(rng, schema)] * 2,
            "   ",
            "1,2",
            header,
            ",,,",
            "",
        ]
        lines_by_file[f"{dataset}_002.csv"] = [header]
        lines_by_file[f"{service}_tripdata_2018-12_000.csv"] = [header]
    lines_by_file["fhv_tripdata_2019-05_000.csv"] = [
        "A,B,C,D",
        f"1,{2**63},2019-05-01 00:00:00",
        f"-{2**63},1.5,,,surplus",
    ]
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_csv_line(rng: random.Random, schema: Schema) -> str:
    def generate_cell(dtype: str) -> str:
        if dtype == "string":
            return rng.choice(TEXT_CELLS)
        valid_values, invalid_values = (
            (TIME_CELLS, INVALID_TIMES)
            if dtype == "timestamp_ntz"
            else (NUMBER_CELLS, INVALID_NUMBERS)
        )
        return rng.choice(invalid_values if rng.random() < 0.06 else valid_values)

    cells = [generate_cell(dtype) for dtype in schema.values()]
    return ",".join(rng.choices([cells, cells[:-2], [*cells, "surplus"]], [8, 1, 1])[0])


def _write_table(output_dir: Path, name: str, schema: Schema, rows: list[dict]) -> None:
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in {**schema, "dataset": "string"}.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)), output_dir / f"{name}.parquet"
    )
