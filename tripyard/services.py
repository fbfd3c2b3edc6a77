"""The four ride services and their published schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]
"""Column names mapped to Spark SQL type names, in column order."""

# The published schemas. Order matters because CSV fields are mapped to columns by position.
YELLOW_SCHEMA: Schema = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

GREEN_SCHEMA: Schema = {
    "vendorid": "int",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "int",
    "pulocationid": "int",
    "dolocationid": "int",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "int",
    "trip_type": "int",
    "congestion_surcharge": "double",
}

FHV_SCHEMA: Schema = {
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "sr_flag": "string",
    "affiliated_base_number": "string",
}

FHVHV_SCHEMA: Schema = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "originating_base_num": "string",
    "request_datetime": "timestamp_ntz",
    "on_scene_datetime": "timestamp_ntz",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_miles": "double",
    "trip_time": "bigint",
    "base_passenger_fare": "double",
    "tolls": "double",
    "bcf": "double",
    "sales_tax": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "tips": "double",
    "driver_pay": "double",
    "shared_request_flag": "string",
    "shared_match_flag": "string",
    "access_a_ride_flag": "string",
    "wav_request_flag": "string",
    "wav_match_flag": "string",
}


@dataclass(frozen=True)
class Service:
    """A ride service's declared schemas and its pickup, dropoff and distance column names."""

    name: str
    schema: Schema
    csv_schema: Schema
    pickup: str
    dropoff: str
    distance: str | None

    @property
    def raw_schema(self) -> Schema:
        """The CSV schema with timestamp columns typed as strings."""
        return {
            name: "string" if dtype == "timestamp_ntz" else dtype
            for name, dtype in self.csv_schema.items()
        }


YELLOW = Service(
    "yellow",
    YELLOW_SCHEMA,
    YELLOW_SCHEMA,
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
)
GREEN = Service(
    "green",
    GREEN_SCHEMA,
    GREEN_SCHEMA,
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "trip_distance",
)
FHV = Service(
    "fhv", FHV_SCHEMA, FHV_SCHEMA, "pickup_datetime", "dropoff_datetime", None
)
# High-volume providers deliver CSV files with the narrower FHV schema.
FHVHV = Service(
    "fhvhv",
    FHVHV_SCHEMA,
    FHV_SCHEMA,
    "pickup_datetime",
    "dropoff_datetime",
    "trip_miles",
)

SERVICES: Mapping[str, Service] = {
    service.name: service for service in (YELLOW, GREEN, FHV, FHVHV)
}


def find_service(name: str) -> Service | None:
    """Find the service for a table, dataset or file name by longest prefix match (``fhvhv`` over ``fhv``)."""
    matches = [prefix for prefix in SERVICES if name.startswith(prefix)]
    return SERVICES[max(matches, key=len)] if matches else None
