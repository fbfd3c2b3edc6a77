"""Ad hoc SQL queries over DataFrames, for analysts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Create or replace a session temp view for each entry in ``views``, then run ``query``.

    ``params`` are bound to the query's ``:name`` parameter markers, which avoids string interpolation.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(params or {}))
