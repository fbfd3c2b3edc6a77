"""Parse timestamps during a load and count parse failures."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripyard.functions.casts import cast_sql, quoted
from tripyard.functions.time_formats import parse_timestamp
from tripyard.services import Service

log = logging.getLogger(__name__)


class TimeParser:
    """Parses a service's pickup and drop-off strings to ``timestamp_ntz``. Use one instance per load.

    Accepts only ``yyyy-MM-dd HH:mm:ss`` by default, or every format ``parse_timestamp`` supports with ``any_format``.
    """

    def __init__(self, service: Service, any_format: bool = False) -> None:
        self._columns = service.pickup, service.dropoff
        self._any_format = any_format
        self._lost = Observation()

    def apply(self, trips: DataFrame) -> DataFrame:
        """Parse both timestamp columns. Failures are counted with an ``Observation`` to avoid an extra pass."""
        temp_cols = {name: f"_parsed_{name}" for name in self._columns}
        metrics = (
            F.count_if(F.isnotnull(name) & F.isnull(temp)).alias(name)
            for name, temp in temp_cols.items()
        )
        parsed = trips.withColumns(
            {temp: self._parse(name) for name, temp in temp_cols.items()}
        )
        result = parsed.observe(self._lost, *metrics).withColumns(
            {name: F.col(temp) for name, temp in temp_cols.items()}
        )
        return result.drop(*temp_cols.values())

    def report(self) -> dict[str, int]:
        """Return parse failure counts per column and log a warning if there are any. Call after the load has run."""
        failure_counts = self._lost.get
        if any(failure_counts.values()):
            log.warning(
                "times that could not be read and became null: %s", failure_counts
            )
        return failure_counts

    def _parse(self, column: str) -> Column:
        if self._any_format:
            return parse_timestamp(column)
        return F.expr(cast_sql(quoted(column), "string", "timestamp_ntz"))
