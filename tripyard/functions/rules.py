"""Helpers for applying user-defined functions to columns."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def make_scalar_udf(
    func: Callable[[Any], Any], return_type: DataType | str
) -> Callable[[Column | str], Column]:
    """Wrap a single-argument scalar Python function as an Arrow UDF.

    Null inputs return null without calling ``func``. Values are sent to Python in Arrow batches, and for non-nested
    types ``func`` runs once per distinct value in a batch, so it must be deterministic.
    """
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply_elementwise(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else func(value) for value in values.to_pylist()],
            arrow_type,
        )

    def apply_to_batch(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return apply_elementwise(values)
        encoded = values.dictionary_encode()
        return apply_elementwise(encoded.dictionary).take(encoded.indices)

    return F.arrow_udf(apply_to_batch, spark_type)


def parity(number_col: str) -> Column:
    """Return ``even`` or ``odd``, or null for null input. Uses built-in expressions to avoid Python UDF overhead."""
    return F.when(F.col(number_col) % 2 == 0, "even").when(
        F.col(number_col).isNotNull(), "odd"
    )
